, base AS (
  SELECT p.force_name, CAST(f.date_key // 10000 AS INTEGER) AS year, CAST(f.date_key // 100 % 100 AS INTEGER) AS month,
    1 AS crimes, 0 AS stops, 0 AS successful_stops, CASE WHEN o.is_resolved THEN 1 ELSE 0 END AS resolved_crimes
  FROM fact_crime_incident f JOIN dim_police_force p ON f.police_force_key = p.police_force_key
  JOIN dim_crime_outcome o ON f.crime_outcome_key = o.crime_outcome_key
  UNION ALL
  SELECT p.force_name, CAST(f.date_key // 10000 AS INTEGER), CAST(f.date_key // 100 % 100 AS INTEGER),
    0, 1, CASE WHEN o.is_successful THEN 1 ELSE 0 END, 0
  FROM fact_stop_search f JOIN dim_police_force p ON f.police_force_key = p.police_force_key
  JOIN dim_search_outcome o ON f.search_outcome_key = o.search_outcome_key)
SELECT CAST(CASE grouping(force_name, year, month) WHEN 0 THEN 0 WHEN 1 THEN 1 WHEN 3 THEN 2 ELSE 3 END AS INTEGER) AS level,
  force_name, year, month, CAST(sum(crimes) AS BIGINT) AS crimes, CAST(sum(stops) AS BIGINT) AS stops,
  CAST(sum(successful_stops) AS BIGINT) AS successful_stops, CAST(sum(resolved_crimes) AS BIGINT) AS resolved_crimes,
  sum(successful_stops) * 100.0 / nullif(sum(stops), 0) AS success_rate,
  sum(resolved_crimes) * 100.0 / nullif(sum(crimes), 0) AS pct_resolved
FROM base GROUP BY ROLLUP (force_name, year, month)
