SELECT ethnicity_officer_defined, CAST(count(*) AS BIGINT) AS stops, CAST(sum(ok) AS BIGINT) AS successful_stops,
  sum(rate) AS expected_successes, CASE WHEN sum(rate) > 0 THEN sum(ok) / sum(rate) END AS success_ratio
FROM (SELECT d.ethnicity_officer_defined, CAST(coalesce(o.is_successful, false) AS INTEGER) AS ok,
        avg(CAST(coalesce(o.is_successful, false) AS INTEGER)) OVER (
          PARTITION BY p.force_name, x.search_type, x.legislation_used, x.object_of_search) AS rate
      FROM fact_stop_search f JOIN dim_demographics d ON f.demographics_key = d.demographics_key
      JOIN dim_search_outcome o ON f.search_outcome_key = o.search_outcome_key
      JOIN dim_police_force p ON f.police_force_key = p.police_force_key
      JOIN dim_search_detail x ON f.search_detail_key = x.search_detail_key)
GROUP BY ethnicity_officer_defined
