SELECT year, month, CAST(rk AS INTEGER) AS rank, latitude, longitude, stops FROM (
  SELECT *, row_number() OVER (PARTITION BY year, month ORDER BY stops DESC, latitude, longitude) AS rk FROM (
    SELECT CAST(year(date) AS INTEGER) AS year, CAST(month(date) AS INTEGER) AS month, latitude, longitude,
      CAST(count(*) AS BIGINT) AS stops
    FROM current_stops WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL))
WHERE rk <= 5
