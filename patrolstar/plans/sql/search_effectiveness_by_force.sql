SELECT p.force_name, CAST(count(*) AS BIGINT) AS total_stops,
  CAST(count(*) FILTER (WHERE o.is_successful) AS BIGINT) AS successful_stops,
  count(*) FILTER (WHERE o.is_successful) * 100.0 / count(*) AS success_rate
FROM fact_stop_search f JOIN dim_police_force p ON f.police_force_key = p.police_force_key
JOIN dim_search_outcome o ON f.search_outcome_key = o.search_outcome_key
GROUP BY p.force_name
