SELECT force_name, delivery_month, strftime(date, '%Y-%m') AS stop_month, CAST(count(*) AS BIGINT) AS stops
FROM current_stops WHERE strftime(date, '%Y-%m') <> delivery_month GROUP BY ALL
