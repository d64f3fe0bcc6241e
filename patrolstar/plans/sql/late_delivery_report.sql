SELECT d.delivery_id, d.feed, d.force_name, d.month, d.release, d.arrived_at, x.newer_release
FROM deliveries d JOIN LATERAL (
  SELECT max(e.release) AS newer_release FROM deliveries e
  WHERE e.feed = d.feed AND e.force_name = d.force_name AND e.month = d.month AND e.arrived_at < d.arrived_at) x ON TRUE
WHERE x.newer_release > d.release
