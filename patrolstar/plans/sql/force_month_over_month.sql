SELECT force_name, year, month, crimes, stops,
  CAST(crimes - lag(crimes) OVER w AS BIGINT) AS crime_change,
  CAST(stops - lag(stops) OVER w AS BIGINT) AS stop_change
FROM (SELECT p.force_name, m.year, m.month, CAST(coalesce(c.n, 0) AS BIGINT) AS crimes, CAST(coalesce(s.n, 0) AS BIGINT) AS stops
      FROM dim_police_force p CROSS JOIN (SELECT DISTINCT year, month FROM dim_date) m
      LEFT JOIN (SELECT police_force_key, date_key // 100 AS ym, count(*) AS n FROM fact_crime_incident GROUP BY ALL) c
        ON c.police_force_key = p.police_force_key AND c.ym = m.year * 100 + m.month
      LEFT JOIN (SELECT police_force_key, date_key // 100 AS ym, count(*) AS n FROM fact_stop_search GROUP BY ALL) s
        ON s.police_force_key = p.police_force_key AND s.ym = m.year * 100 + m.month)
WINDOW w AS (PARTITION BY force_name ORDER BY year, month)
