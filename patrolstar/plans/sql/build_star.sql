SELECT 'dim_date' AS table_name, count(*) AS row_count FROM dim_date
UNION ALL SELECT 'dim_location', count(*) FROM dim_location
UNION ALL SELECT 'dim_police_force', count(*) FROM dim_police_force
UNION ALL SELECT 'dim_crime_type', count(*) FROM dim_crime_type
UNION ALL SELECT 'dim_crime_outcome', count(*) FROM dim_crime_outcome
UNION ALL SELECT 'dim_search_outcome', count(*) FROM dim_search_outcome
UNION ALL SELECT 'dim_demographics', count(*) FROM dim_demographics
UNION ALL SELECT 'dim_search_detail', count(*) FROM dim_search_detail
UNION ALL SELECT 'fact_crime_incident', count(*) FROM fact_crime_incident
UNION ALL SELECT 'fact_stop_search', count(*) FROM fact_stop_search
