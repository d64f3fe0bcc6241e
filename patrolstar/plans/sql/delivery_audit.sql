SELECT d.delivery_id, d.feed,
  CASE WHEN d.delivery_id IN (SELECT delivery_id FROM current_deliveries) THEN 'current'
       WHEN EXISTS (SELECT 1 FROM deliveries e WHERE e.file_name = d.file_name AND e.delivery_id < d.delivery_id) THEN 'copy'
       ELSE 'superseded' END AS status,
  CAST(coalesce(r.raw_rows, 0) AS BIGINT) AS raw_rows,
  CAST(coalesce(b.bad_pages, 0) AS BIGINT) AS bad_pages,
  CAST(coalesce(r.rejected_rows, 0) AS BIGINT) AS rejected_rows,
  CAST(CASE WHEN d.delivery_id IN (SELECT delivery_id FROM current_deliveries) THEN coalesce(r.accepted, 0) ELSE 0 END AS BIGINT) AS loaded_rows
FROM deliveries d
LEFT JOIN (SELECT delivery_id, count(*) AS raw_rows, count(*) FILTER (WHERE reject_reason IS NOT NULL) AS rejected_rows,
             count(DISTINCT crime_id) FILTER (WHERE reject_reason IS NULL)
               + count(*) FILTER (WHERE reject_reason IS NULL AND crime_id IS NULL) AS accepted
           FROM clean_crime_r GROUP BY delivery_id
           UNION ALL
           SELECT delivery_id, count(*), count(*) FILTER (WHERE reject_reason IS NOT NULL),
             count(*) FILTER (WHERE reject_reason IS NULL)
           FROM clean_stops_r GROUP BY delivery_id) r ON d.delivery_id = r.delivery_id
LEFT JOIN (SELECT delivery_id, count(*) AS bad_pages FROM bad_pages GROUP BY delivery_id) b ON d.delivery_id = b.delivery_id
