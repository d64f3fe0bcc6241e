SELECT force_name, CAST(count(*) AS BIGINT) AS stops,
  CAST(count(*) FILTER (WHERE strftime(date, '%H:%M:%S') = '00:00:00') AS BIGINT) AS unknown_time,
  count(*) FILTER (WHERE strftime(date, '%H:%M:%S') = '00:00:00') * 100.0 / count(*) AS pct_unknown
FROM current_stops GROUP BY force_name
