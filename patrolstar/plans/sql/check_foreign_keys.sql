SELECT 'fact_crime_incident' AS table_name, 'fk:date_key' AS rule, CAST(count(*) AS BIGINT) AS violations FROM fact_crime_incident WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date)
UNION ALL
SELECT 'fact_crime_incident' AS table_name, 'fk:location_key' AS rule, CAST(count(*) AS BIGINT) AS violations FROM fact_crime_incident WHERE location_key IS NOT NULL AND location_key NOT IN (SELECT location_key FROM dim_location)
UNION ALL
SELECT 'fact_crime_incident' AS table_name, 'fk:police_force_key' AS rule, CAST(count(*) AS BIGINT) AS violations FROM fact_crime_incident WHERE police_force_key IS NOT NULL AND police_force_key NOT IN (SELECT police_force_key FROM dim_police_force)
UNION ALL
SELECT 'fact_crime_incident' AS table_name, 'fk:crime_type_key' AS rule, CAST(count(*) AS BIGINT) AS violations FROM fact_crime_incident WHERE crime_type_key IS NOT NULL AND crime_type_key NOT IN (SELECT crime_type_key FROM dim_crime_type)
UNION ALL
SELECT 'fact_crime_incident' AS table_name, 'fk:crime_outcome_key' AS rule, CAST(count(*) AS BIGINT) AS violations FROM fact_crime_incident WHERE crime_outcome_key IS NOT NULL AND crime_outcome_key NOT IN (SELECT crime_outcome_key FROM dim_crime_outcome)
UNION ALL
SELECT 'fact_stop_search' AS table_name, 'fk:date_key' AS rule, CAST(count(*) AS BIGINT) AS violations FROM fact_stop_search WHERE date_key IS NOT NULL AND date_key NOT IN (SELECT date_key FROM dim_date)
UNION ALL
SELECT 'fact_stop_search' AS table_name, 'fk:location_key' AS rule, CAST(count(*) AS BIGINT) AS violations FROM fact_stop_search WHERE location_key IS NOT NULL AND location_key NOT IN (SELECT location_key FROM dim_location)
UNION ALL
SELECT 'fact_stop_search' AS table_name, 'fk:police_force_key' AS rule, CAST(count(*) AS BIGINT) AS violations FROM fact_stop_search WHERE police_force_key IS NOT NULL AND police_force_key NOT IN (SELECT police_force_key FROM dim_police_force)
UNION ALL
SELECT 'fact_stop_search' AS table_name, 'fk:demographics_key' AS rule, CAST(count(*) AS BIGINT) AS violations FROM fact_stop_search WHERE demographics_key IS NOT NULL AND demographics_key NOT IN (SELECT demographics_key FROM dim_demographics)
UNION ALL
SELECT 'fact_stop_search' AS table_name, 'fk:search_outcome_key' AS rule, CAST(count(*) AS BIGINT) AS violations FROM fact_stop_search WHERE search_outcome_key IS NOT NULL AND search_outcome_key NOT IN (SELECT search_outcome_key FROM dim_search_outcome)
UNION ALL
SELECT 'fact_stop_search' AS table_name, 'fk:search_detail_key' AS rule, CAST(count(*) AS BIGINT) AS violations FROM fact_stop_search WHERE search_detail_key IS NOT NULL AND search_detail_key NOT IN (SELECT search_detail_key FROM dim_search_detail)
