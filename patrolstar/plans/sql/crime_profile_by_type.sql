SELECT t.crime_type_name, CAST(count(*) AS BIGINT) AS incidents,
  CAST(count(*) FILTER (WHERE o.is_resolved) AS BIGINT) AS resolved,
  count(*) FILTER (WHERE o.is_resolved) * 100.0 / count(*) AS pct_resolved
FROM fact_crime_incident f JOIN dim_crime_type t ON f.crime_type_key = t.crime_type_key
JOIN dim_crime_outcome o ON f.crime_outcome_key = o.crime_outcome_key
GROUP BY t.crime_type_name
