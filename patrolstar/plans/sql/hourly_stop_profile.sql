SELECT g.weekday, g.hour, CAST(coalesce(c.n, 0) AS BIGINT) AS stops,
  coalesce(c.n, 0) * 100.0 / (SELECT count(*) FROM current_stops WHERE strftime(date, '%H:%M:%S') <> '00:00:00') AS share_pct
FROM (SELECT CAST(w AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour FROM range(1, 8) t(w), range(0, 24) u(h)) g
LEFT JOIN (SELECT CAST(isodow(date) AS INTEGER) AS weekday, CAST(hour(date) AS INTEGER) AS hour, count(*) AS n
           FROM current_stops WHERE strftime(date, '%H:%M:%S') <> '00:00:00' GROUP BY ALL) c
  ON g.weekday = c.weekday AND g.hour = c.hour
