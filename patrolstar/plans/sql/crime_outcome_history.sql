, snapshots AS (
  SELECT force_name, month, release, min(delivery_id) AS delivery_id,
    row_number() OVER (PARTITION BY force_name, month ORDER BY release) AS place
  FROM deliveries WHERE feed = 'crime' GROUP BY force_name, month, release),
listed AS (
  SELECT s.force_name, s.month, s.place, s.release, c.crime_id, max(c.last_outcome_category) AS outcome
  FROM clean_crime_r c JOIN snapshots s ON c.delivery_id = s.delivery_id
  WHERE c.reject_reason IS NULL AND c.crime_id IS NOT NULL GROUP BY ALL),
-- A run starts where the snapshot before does not list the crime with the same outcome.
starts AS (
  SELECT l.* FROM listed l WHERE NOT EXISTS (
    SELECT 1 FROM listed p WHERE p.force_name = l.force_name AND p.month = l.month AND p.crime_id = l.crime_id
      AND p.place = l.place - 1 AND p.outcome IS NOT DISTINCT FROM l.outcome)),
ends AS (
  SELECT l.* FROM listed l WHERE NOT EXISTS (
    SELECT 1 FROM listed p WHERE p.force_name = l.force_name AND p.month = l.month AND p.crime_id = l.crime_id
      AND p.place = l.place + 1 AND p.outcome IS NOT DISTINCT FROM l.outcome)),
runs AS (
  SELECT a.force_name, a.month, a.crime_id, a.release AS valid_from, a.outcome, min(b.place) AS last_place
  FROM starts a JOIN ends b ON a.force_name = b.force_name AND a.month = b.month AND a.crime_id = b.crime_id
    AND b.place >= a.place GROUP BY ALL)
SELECT r.force_name AS delivery_force, r.month AS delivery_month, r.crime_id, r.valid_from, n.release AS valid_to, r.outcome
FROM runs r LEFT JOIN snapshots n ON n.force_name = r.force_name AND n.month = r.month AND n.place = r.last_place + 1
