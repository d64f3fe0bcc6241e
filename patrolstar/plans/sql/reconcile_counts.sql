SELECT feed, raw_rows, rejected_rows, superseded_rows, duplicate_rows, fact_rows,
  raw_rows = fact_rows + rejected_rows + superseded_rows + duplicate_rows AS balanced
FROM (
  SELECT 'crime' AS feed, CAST(count(*) AS BIGINT) AS raw_rows,
    CAST(count(*) FILTER (WHERE reject_reason IS NOT NULL) AS BIGINT) AS rejected_rows,
    CAST(count(*) FILTER (WHERE reject_reason IS NULL AND delivery_id NOT IN (SELECT delivery_id FROM current_deliveries)) AS BIGINT) AS superseded_rows,
    CAST(count(*) FILTER (WHERE reject_reason IS NULL AND crime_id IS NOT NULL AND delivery_id IN (SELECT delivery_id FROM current_deliveries))
      - count(DISTINCT crime_id) FILTER (WHERE reject_reason IS NULL AND delivery_id IN (SELECT delivery_id FROM current_deliveries)) AS BIGINT) AS duplicate_rows,
    (SELECT CAST(count(*) AS BIGINT) FROM fact_crime_incident) AS fact_rows
  FROM clean_crime_r
  UNION ALL
  SELECT 'stops', CAST(count(*) AS BIGINT),
    CAST(count(*) FILTER (WHERE reject_reason IS NOT NULL) AS BIGINT),
    CAST(count(*) FILTER (WHERE reject_reason IS NULL AND delivery_id NOT IN (SELECT delivery_id FROM current_deliveries)) AS BIGINT),
    CAST(0 AS BIGINT), (SELECT CAST(count(*) AS BIGINT) FROM fact_stop_search)
  FROM clean_stops_r)
