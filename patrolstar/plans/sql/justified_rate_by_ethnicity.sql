SELECT ethnicity_officer_defined,
  floor((k * 20000 + n) / (2 * n)) / 100.0 AS justified_search_rate_percent
FROM (SELECT d.ethnicity_officer_defined,
        CAST(sum(CASE WHEN o.is_successful = TRUE THEN 1 ELSE 0 END) AS BIGINT) AS k,
        CAST(count(DISTINCT f.stop_id) AS BIGINT) AS n
      FROM fact_stop_search f JOIN dim_demographics d ON f.demographics_key = d.demographics_key
      LEFT JOIN dim_search_outcome o ON f.search_outcome_key = o.search_outcome_key
      GROUP BY d.ethnicity_officer_defined)
ORDER BY justified_search_rate_percent DESC, ethnicity_officer_defined ASC NULLS LAST
