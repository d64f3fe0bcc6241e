SELECT delivery_id, crime_id, month, reported_by, falls_within, force_name, longitude, latitude, location,
  lsoa_code, lsoa_name, crime_type, last_outcome_category, context, delivery_force, delivery_month, release,
  reject_reason
FROM clean_crime_r
