SELECT delivery_id, type, date, part_of_a_policing_operation, policing_operation, latitude, longitude, gender,
  age_range, self_defined_ethnicity, officer_defined_ethnicity, legislation, object_of_search, outcome,
  outcome_linked_to_object_of_search, removal_of_more_than_outer_clothing, force_name, delivery_month, release,
  reject_reason
FROM clean_stops_r
