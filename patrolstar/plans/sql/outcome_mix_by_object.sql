SELECT object_of_search, outcome_name, stops,
  stops * 100.0 / sum(stops) OVER (PARTITION BY object_of_search) AS share_pct
FROM (SELECT d.object_of_search, o.outcome_name, CAST(count(*) AS BIGINT) AS stops
      FROM fact_stop_search f JOIN dim_search_detail d ON f.search_detail_key = d.search_detail_key
      JOIN dim_search_outcome o ON f.search_outcome_key = o.search_outcome_key GROUP BY ALL)
