SELECT 'dim_date' AS table_name, 'primary_key' AS rule, CAST(count(*) FILTER (WHERE date_key IS NULL) + count(date_key) - count(DISTINCT date_key) AS BIGINT) AS violations FROM dim_date
UNION ALL
SELECT 'dim_location' AS table_name, 'primary_key' AS rule, CAST(count(*) FILTER (WHERE location_key IS NULL) + count(location_key) - count(DISTINCT location_key) AS BIGINT) AS violations FROM dim_location
UNION ALL
SELECT 'dim_police_force' AS table_name, 'primary_key' AS rule, CAST(count(*) FILTER (WHERE police_force_key IS NULL) + count(police_force_key) - count(DISTINCT police_force_key) AS BIGINT) AS violations FROM dim_police_force
UNION ALL
SELECT 'dim_crime_type' AS table_name, 'primary_key' AS rule, CAST(count(*) FILTER (WHERE crime_type_key IS NULL) + count(crime_type_key) - count(DISTINCT crime_type_key) AS BIGINT) AS violations FROM dim_crime_type
UNION ALL
SELECT 'dim_crime_outcome' AS table_name, 'primary_key' AS rule, CAST(count(*) FILTER (WHERE crime_outcome_key IS NULL) + count(crime_outcome_key) - count(DISTINCT crime_outcome_key) AS BIGINT) AS violations FROM dim_crime_outcome
UNION ALL
SELECT 'dim_search_outcome' AS table_name, 'primary_key' AS rule, CAST(count(*) FILTER (WHERE search_outcome_key IS NULL) + count(search_outcome_key) - count(DISTINCT search_outcome_key) AS BIGINT) AS violations FROM dim_search_outcome
UNION ALL
SELECT 'dim_demographics' AS table_name, 'primary_key' AS rule, CAST(count(*) FILTER (WHERE demographics_key IS NULL) + count(demographics_key) - count(DISTINCT demographics_key) AS BIGINT) AS violations FROM dim_demographics
UNION ALL
SELECT 'dim_search_detail' AS table_name, 'primary_key' AS rule, CAST(count(*) FILTER (WHERE search_detail_key IS NULL) + count(search_detail_key) - count(DISTINCT search_detail_key) AS BIGINT) AS violations FROM dim_search_detail
UNION ALL
SELECT 'fact_crime_incident' AS table_name, 'primary_key' AS rule, CAST(count(*) FILTER (WHERE crime_id IS NULL) + count(crime_id) - count(DISTINCT crime_id) AS BIGINT) AS violations FROM fact_crime_incident
UNION ALL
SELECT 'fact_stop_search' AS table_name, 'primary_key' AS rule, CAST(count(*) FILTER (WHERE stop_id IS NULL) + count(stop_id) - count(DISTINCT stop_id) AS BIGINT) AS violations FROM fact_stop_search
