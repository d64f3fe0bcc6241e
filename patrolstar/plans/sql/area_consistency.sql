SELECT lsoa_code, CAST(count(DISTINCT lsoa_name) AS BIGINT) AS n_names,
  CAST(count(DISTINCT CASE WHEN latitude IS NOT NULL AND longitude IS NOT NULL THEN (latitude, longitude) END) AS BIGINT) AS n_points,
  CAST(count(*) AS BIGINT) AS crimes
FROM latest_crimes WHERE lsoa_code IS NOT NULL GROUP BY lsoa_code
