SELECT ethnicity_officer_defined, age_range, gender, stops,
  stops * 100.0 / sum(stops) OVER () AS share_pct,
  ok * 100.0 / stops AS success_rate,
  (ok * 100.0 / stops) / nullif(sum(ok) OVER () * 100.0 / sum(stops) OVER (), 0) AS relative_success
FROM (SELECT d.ethnicity_officer_defined, d.age_range, d.gender, CAST(count(*) AS BIGINT) AS stops,
        count(*) FILTER (WHERE o.is_successful) AS ok
      FROM fact_stop_search f LEFT JOIN dim_demographics d ON f.demographics_key = d.demographics_key
      JOIN dim_search_outcome o ON f.search_outcome_key = o.search_outcome_key
      GROUP BY ALL)
