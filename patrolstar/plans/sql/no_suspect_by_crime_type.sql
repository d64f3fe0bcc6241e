SELECT t.crime_type_name, CAST(count(f.crime_id) AS BIGINT) AS total_unresolved_cases
FROM fact_crime_incident f JOIN dim_crime_type t ON f.crime_type_key = t.crime_type_key
JOIN dim_crime_outcome o ON f.crime_outcome_key = o.crime_outcome_key
WHERE o.outcome_name = 'Investigation complete; no suspect identified'
GROUP BY t.crime_type_name
ORDER BY total_unresolved_cases DESC, t.crime_type_name
