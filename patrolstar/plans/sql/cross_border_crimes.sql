SELECT reported_by, falls_within, CAST(count(*) AS BIGINT) AS crimes FROM (
  SELECT nullif(trim(reported_by, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS reported_by,
         nullif(trim(falls_within, ' ' || chr(9) || chr(10) || chr(13) || chr(12) || chr(11)), '') AS falls_within
  FROM stage_crime WHERE delivery_id IN (SELECT delivery_id FROM current_deliveries WHERE feed = 'crime'))
WHERE reported_by IS NOT NULL AND falls_within IS NOT NULL AND reported_by <> falls_within
GROUP BY ALL
