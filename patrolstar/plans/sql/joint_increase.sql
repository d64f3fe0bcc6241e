SELECT year, month, total_crime_incidents, total_stop_events,
  CAST(total_crime_incidents - lag(total_crime_incidents) OVER w AS BIGINT) AS crime_change,
  CAST(total_stop_events - lag(total_stop_events) OVER w AS BIGINT) AS stop_change,
  CASE WHEN lag(total_crime_incidents) OVER w IS NULL THEN NULL
       ELSE total_crime_incidents > lag(total_crime_incidents) OVER w AND total_stop_events > lag(total_stop_events) OVER w END AS both_rise
FROM (SELECT d.year, d.month,
        CAST(coalesce(sum(c.n), 0) AS BIGINT) AS total_crime_incidents, CAST(coalesce(sum(s.n), 0) AS BIGINT) AS total_stop_events
      FROM dim_date d
      LEFT JOIN (SELECT date_key, count(*) AS n FROM fact_crime_incident GROUP BY 1) c ON d.date_key = c.date_key
      LEFT JOIN (SELECT date_key, count(*) AS n FROM fact_stop_search GROUP BY 1) s ON d.date_key = s.date_key
      GROUP BY d.year, d.month)
WINDOW w AS (ORDER BY year, month)
