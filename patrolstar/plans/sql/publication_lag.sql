SELECT feed, force_name, CAST(count(*) AS BIGINT) AS months, CAST(min(lag) AS INTEGER) AS min_lag_months,
  avg(lag) AS mean_lag_months, CAST(max(lag) AS INTEGER) AS max_lag_months,
  CAST(count(*) FILTER (WHERE n_releases > 1) AS BIGINT) AS revised_months
FROM (SELECT feed, force_name, month,
        (CAST(substr(min(release), 1, 4) AS INTEGER) * 12 + CAST(substr(min(release), 6, 2) AS INTEGER))
        - (CAST(substr(month, 1, 4) AS INTEGER) * 12 + CAST(substr(month, 6, 2) AS INTEGER)) AS lag,
        count(DISTINCT release) AS n_releases
      FROM deliveries GROUP BY feed, force_name, month)
GROUP BY feed, force_name
