SELECT CAST(row_number() OVER (ORDER BY approx_stops DESC, latitude, longitude) AS INTEGER) AS rank,
  latitude, longitude, approx_stops
FROM (SELECT latitude, longitude, CAST(count(*) AS BIGINT) AS approx_stops FROM current_stops
      WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY ALL
      ORDER BY approx_stops DESC, latitude, longitude LIMIT 20)
