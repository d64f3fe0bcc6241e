SELECT dd.year, dd.month_name, CAST(count(fci.crime_id) AS BIGINT) AS total_crime_incidents,
  CAST(count(fss.stop_id) AS BIGINT) AS total_stop_events
FROM dim_date dd LEFT JOIN fact_crime_incident fci ON dd.date_key = fci.date_key
LEFT JOIN fact_stop_search fss ON dd.date_key = fss.date_key
GROUP BY dd.year, dd.month_name
ORDER BY dd.year, dd.month_name
