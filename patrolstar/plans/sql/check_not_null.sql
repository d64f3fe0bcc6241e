SELECT 'dim_date' AS table_name, 'not_null:full_date' AS rule, CAST(count(*) FILTER (WHERE full_date IS NULL) AS BIGINT) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'not_null:year' AS rule, CAST(count(*) FILTER (WHERE year IS NULL) AS BIGINT) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'not_null:month' AS rule, CAST(count(*) FILTER (WHERE month IS NULL) AS BIGINT) AS violations FROM dim_date
UNION ALL
SELECT 'dim_date' AS table_name, 'not_null:month_name' AS rule, CAST(count(*) FILTER (WHERE month_name IS NULL) AS BIGINT) AS violations FROM dim_date
UNION ALL
SELECT 'dim_police_force' AS table_name, 'not_null:force_name' AS rule, CAST(count(*) FILTER (WHERE force_name IS NULL) AS BIGINT) AS violations FROM dim_police_force
UNION ALL
SELECT 'dim_crime_type' AS table_name, 'not_null:crime_type_name' AS rule, CAST(count(*) FILTER (WHERE crime_type_name IS NULL) AS BIGINT) AS violations FROM dim_crime_type
UNION ALL
SELECT 'fact_crime_incident' AS table_name, 'not_null:date_key' AS rule, CAST(count(*) FILTER (WHERE date_key IS NULL) AS BIGINT) AS violations FROM fact_crime_incident
UNION ALL
SELECT 'fact_crime_incident' AS table_name, 'not_null:location_key' AS rule, CAST(count(*) FILTER (WHERE location_key IS NULL) AS BIGINT) AS violations FROM fact_crime_incident
UNION ALL
SELECT 'fact_crime_incident' AS table_name, 'not_null:police_force_key' AS rule, CAST(count(*) FILTER (WHERE police_force_key IS NULL) AS BIGINT) AS violations FROM fact_crime_incident
UNION ALL
SELECT 'fact_crime_incident' AS table_name, 'not_null:crime_type_key' AS rule, CAST(count(*) FILTER (WHERE crime_type_key IS NULL) AS BIGINT) AS violations FROM fact_crime_incident
UNION ALL
SELECT 'fact_crime_incident' AS table_name, 'not_null:crime_outcome_key' AS rule, CAST(count(*) FILTER (WHERE crime_outcome_key IS NULL) AS BIGINT) AS violations FROM fact_crime_incident
UNION ALL
SELECT 'fact_stop_search' AS table_name, 'not_null:date_key' AS rule, CAST(count(*) FILTER (WHERE date_key IS NULL) AS BIGINT) AS violations FROM fact_stop_search
UNION ALL
SELECT 'fact_stop_search' AS table_name, 'not_null:location_key' AS rule, CAST(count(*) FILTER (WHERE location_key IS NULL) AS BIGINT) AS violations FROM fact_stop_search
UNION ALL
SELECT 'fact_stop_search' AS table_name, 'not_null:police_force_key' AS rule, CAST(count(*) FILTER (WHERE police_force_key IS NULL) AS BIGINT) AS violations FROM fact_stop_search
UNION ALL
SELECT 'fact_stop_search' AS table_name, 'not_null:search_outcome_key' AS rule, CAST(count(*) FILTER (WHERE search_outcome_key IS NULL) AS BIGINT) AS violations FROM fact_stop_search
UNION ALL
SELECT 'fact_stop_search' AS table_name, 'not_null:search_detail_key' AS rule, CAST(count(*) FILTER (WHERE search_detail_key IS NULL) AS BIGINT) AS violations FROM fact_stop_search
