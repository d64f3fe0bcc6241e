SELECT d.year, d.month, d.month_name,
  CAST(coalesce(sum(c.n), 0) AS BIGINT) AS total_crime_incidents, CAST(coalesce(sum(s.n), 0) AS BIGINT) AS total_stop_events
FROM dim_date d
LEFT JOIN (SELECT date_key, count(*) AS n FROM fact_crime_incident GROUP BY 1) c ON d.date_key = c.date_key
LEFT JOIN (SELECT date_key, count(*) AS n FROM fact_stop_search GROUP BY 1) s ON d.date_key = s.date_key
GROUP BY d.year, d.month, d.month_name
ORDER BY d.year, d.month
