SELECT a.lsoa_code, m.year, m.month, CAST(coalesce(c.n, 0) AS BIGINT) AS crimes, CAST(coalesce(s.n, 0) AS BIGINT) AS stops
FROM (SELECT DISTINCT lsoa_code FROM dim_location WHERE lsoa_code IS NOT NULL) a
CROSS JOIN (SELECT DISTINCT year, month FROM dim_date) m
LEFT JOIN (SELECT l.lsoa_code, f.date_key // 100 AS ym, count(*) AS n FROM fact_crime_incident f
           JOIN dim_location l ON f.location_key = l.location_key GROUP BY ALL) c
  ON c.lsoa_code = a.lsoa_code AND c.ym = m.year * 100 + m.month
LEFT JOIN (SELECT l.lsoa_code, f.date_key // 100 AS ym, count(*) AS n FROM fact_stop_search f
           JOIN dim_location l ON f.location_key = l.location_key GROUP BY ALL) s
  ON s.lsoa_code = a.lsoa_code AND s.ym = m.year * 100 + m.month
