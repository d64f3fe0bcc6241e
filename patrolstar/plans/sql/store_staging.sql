SELECT d.feed, d.force_name, d.month, d.release, CAST(coalesce(c.n, 0) AS BIGINT) AS rows,
  CAST(coalesce(c.rejected, 0) AS BIGINT) AS rejected
FROM deliveries d
LEFT JOIN (SELECT delivery_id, count(*) AS n, count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected
           FROM clean_crime_r GROUP BY delivery_id
           UNION ALL
           SELECT delivery_id, count(*), count(*) FILTER (WHERE reject_reason IS NOT NULL)
           FROM clean_stops_r GROUP BY delivery_id) c ON d.delivery_id = c.delivery_id
WHERE d.delivery_id IN (SELECT min(delivery_id) FROM deliveries GROUP BY file_name)
