SELECT feed, force_name, year, month, CAST(count(*) AS BIGINT) AS rows,
  CAST(count(*) FILTER (WHERE unloc) AS BIGINT) AS unlocated,
  count(*) FILTER (WHERE unloc) * 100.0 / count(*) AS pct_unlocated
FROM (SELECT 'crime' AS feed, p.force_name, CAST(f.date_key // 10000 AS INTEGER) AS year,
        CAST(f.date_key // 100 % 100 AS INTEGER) AS month, l.latitude IS NULL AS unloc
      FROM fact_crime_incident f JOIN dim_police_force p ON f.police_force_key = p.police_force_key
      JOIN dim_location l ON f.location_key = l.location_key
      UNION ALL
      SELECT 'stops', p.force_name, CAST(f.date_key // 10000 AS INTEGER), CAST(f.date_key // 100 % 100 AS INTEGER),
        l.latitude IS NULL
      FROM fact_stop_search f JOIN dim_police_force p ON f.police_force_key = p.police_force_key
      JOIN dim_location l ON f.location_key = l.location_key)
GROUP BY ALL
