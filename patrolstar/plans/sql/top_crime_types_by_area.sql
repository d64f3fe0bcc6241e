SELECT lsoa_code, CAST(rk AS INTEGER) AS rank, crime_type_name, crimes FROM (
  SELECT *, row_number() OVER (PARTITION BY lsoa_code ORDER BY crimes DESC, crime_type_name) AS rk FROM (
    SELECT l.lsoa_code, t.crime_type_name, CAST(count(*) AS BIGINT) AS crimes
    FROM fact_crime_incident f JOIN dim_location l ON f.location_key = l.location_key
    JOIN dim_crime_type t ON f.crime_type_key = t.crime_type_key
    WHERE l.lsoa_code IS NOT NULL GROUP BY ALL))
WHERE rk <= 3
