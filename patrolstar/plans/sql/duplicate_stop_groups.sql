SELECT CAST(group_size AS BIGINT) AS group_size, CAST(count(*) AS BIGINT) AS groups,
  CAST(group_size * count(*) AS BIGINT) AS stops
FROM (SELECT count(*) AS group_size FROM current_stops
      GROUP BY type, date, part_of_a_policing_operation, policing_operation, latitude, longitude, gender, age_range,
        self_defined_ethnicity, officer_defined_ethnicity, legislation, object_of_search, outcome,
        outcome_linked_to_object_of_search, removal_of_more_than_outer_clothing, force_name)
GROUP BY group_size
