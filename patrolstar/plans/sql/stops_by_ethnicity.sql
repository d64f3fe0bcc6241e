SELECT d.ethnicity_officer_defined, CAST(count(f.stop_id) AS BIGINT) AS total_stops
FROM fact_stop_search f JOIN dim_demographics d ON f.demographics_key = d.demographics_key
GROUP BY d.ethnicity_officer_defined
ORDER BY total_stops DESC, d.ethnicity_officer_defined ASC NULLS LAST
