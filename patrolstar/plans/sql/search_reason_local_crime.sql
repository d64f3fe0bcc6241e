, area_crimes AS (
  SELECT l.lsoa_code, t.crime_type_name
  FROM fact_crime_incident f JOIN dim_location l ON f.location_key = l.location_key
  JOIN dim_crime_type t ON f.crime_type_key = t.crime_type_key WHERE l.lsoa_code IS NOT NULL),
area_stops AS (
  SELECT x.object_of_search, l.lsoa_code
  FROM fact_stop_search f JOIN dim_location l ON f.location_key = l.location_key
  JOIN dim_search_detail x ON f.search_detail_key = x.search_detail_key WHERE l.lsoa_code IS NOT NULL),
area_types AS (
  SELECT a.lsoa_code, t.crime_type_name, count(*) FILTER (WHERE a.crime_type_name = t.crime_type_name) * 100.0 / count(*) AS pct
  FROM area_crimes a, (SELECT DISTINCT crime_type_name FROM area_crimes) t GROUP BY ALL),
overall AS (
  SELECT crime_type_name, count(*) * 100.0 / (SELECT count(*) FROM area_crimes) AS pct FROM area_crimes GROUP BY ALL)
SELECT s.object_of_search, a.crime_type_name, CAST(count(*) AS BIGINT) AS stops, avg(a.pct) AS local_share_pct,
  any_value(o.pct) AS overall_share_pct, avg(a.pct) / any_value(o.pct) AS concentration
FROM area_stops s JOIN area_types a ON s.lsoa_code = a.lsoa_code JOIN overall o ON a.crime_type_name = o.crime_type_name
GROUP BY s.object_of_search, a.crime_type_name
