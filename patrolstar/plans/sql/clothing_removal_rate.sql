SELECT officer_defined_ethnicity, age_range, CAST(count(*) AS BIGINT) AS stops,
  CAST(count(removal_of_more_than_outer_clothing) AS BIGINT) AS known,
  CAST(count(*) FILTER (WHERE removal_of_more_than_outer_clothing) AS BIGINT) AS removals,
  count(*) FILTER (WHERE removal_of_more_than_outer_clothing) * 100.0 / nullif(count(removal_of_more_than_outer_clothing), 0) AS removal_rate
FROM current_stops GROUP BY ALL
