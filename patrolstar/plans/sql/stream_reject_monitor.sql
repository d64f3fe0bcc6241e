SELECT q.delivery_id, d.feed, q.reason, CAST(count(*) AS BIGINT) AS rejected
FROM (SELECT delivery_id, reject_reason AS reason FROM clean_crime_r WHERE reject_reason IS NOT NULL
      UNION ALL SELECT delivery_id, reject_reason FROM clean_stops_r WHERE reject_reason IS NOT NULL
      UNION ALL SELECT delivery_id, 'bad_payload' FROM bad_pages) q
JOIN deliveries d ON q.delivery_id = d.delivery_id
GROUP BY ALL
