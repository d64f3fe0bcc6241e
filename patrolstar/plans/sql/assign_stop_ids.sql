SELECT stop_id, delivery_id, date, force_name, type, latitude, longitude, gender, age_range,
  self_defined_ethnicity, officer_defined_ethnicity, legislation, object_of_search, outcome,
  outcome_linked_to_object_of_search, removal_of_more_than_outer_clothing, part_of_a_policing_operation,
  policing_operation, delivery_month, release
FROM current_stops
