SELECT force_name, distance_band, stops, stops * 100.0 / sum(stops) OVER (PARTITION BY force_name) AS share_pct
FROM (SELECT s.force_name,
        CASE WHEN s.latitude IS NULL OR s.longitude IS NULL THEN 'unlocated'
             WHEN a.distance_m IS NULL THEN 'none'
             WHEN round(a.distance_m * 1000) = 0 THEN 'exact'
             ELSE CAST(least(CAST(floor(round(a.distance_m * 1000) / 50000) * 50 AS INTEGER), 200) AS VARCHAR) || '-' ||
                  CAST(least(CAST(floor(round(a.distance_m * 1000) / 50000) * 50 AS INTEGER), 200) + 50 AS VARCHAR) END AS distance_band,
        CAST(count(*) AS BIGINT) AS stops
      FROM current_stops s LEFT JOIN stop_areas a ON s.latitude = a.latitude AND s.longitude = a.longitude
      GROUP BY ALL)
