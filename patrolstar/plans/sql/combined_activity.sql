SELECT coalesce(c.lsoa_code, s.lsoa_code) AS lsoa_code, coalesce(c.year, s.year) AS year,
  coalesce(c.month, s.month) AS month, coalesce(c.crimes, 0) AS crimes, coalesce(s.stops, 0) AS stops,
  coalesce(s.successful_stops, 0) AS successful_stops
FROM (SELECT l.lsoa_code, CAST(f.date_key // 10000 AS INTEGER) AS year, CAST(f.date_key // 100 % 100 AS INTEGER) AS month,
        CAST(count(*) AS BIGINT) AS crimes
      FROM fact_crime_incident f JOIN dim_location l ON f.location_key = l.location_key GROUP BY ALL) c
FULL JOIN (SELECT l.lsoa_code, CAST(f.date_key // 10000 AS INTEGER) AS year, CAST(f.date_key // 100 % 100 AS INTEGER) AS month,
        CAST(count(*) AS BIGINT) AS stops,
        CAST(count(*) FILTER (WHERE o.is_successful) AS BIGINT) AS successful_stops
      FROM fact_stop_search f JOIN dim_location l ON f.location_key = l.location_key
      JOIN dim_search_outcome o ON f.search_outcome_key = o.search_outcome_key GROUP BY ALL) s
  ON c.lsoa_code IS NOT DISTINCT FROM s.lsoa_code AND c.year = s.year AND c.month = s.month
