SELECT d.search_type, d.legislation_used, d.object_of_search, CAST(count(*) AS BIGINT) AS total_stops,
  CAST(count(*) FILTER (WHERE o.is_successful) AS BIGINT) AS successful_stops,
  count(*) FILTER (WHERE o.is_successful) * 100.0 / count(*) AS success_rate
FROM fact_stop_search f JOIN dim_search_detail d ON f.search_detail_key = d.search_detail_key
JOIN dim_search_outcome o ON f.search_outcome_key = o.search_outcome_key
GROUP BY ALL
