SELECT CAST(sum(CASE WHEN o.is_successful = TRUE THEN 1 ELSE 0 END) AS DOUBLE) * 100 / nullif(count(f.stop_id), 0)
  AS overall_successful_outcome_rate
FROM fact_stop_search f JOIN dim_search_outcome o ON f.search_outcome_key = o.search_outcome_key
