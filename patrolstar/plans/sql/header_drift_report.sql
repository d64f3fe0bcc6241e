SELECT delivery_id, feed, CAST(coalesce(len(header), 0) AS INTEGER) AS n_header,
  list_filter(CASE feed WHEN 'crime' THEN ['crime_id','month','reported_by','falls_within','longitude','latitude','location','lsoa_code','lsoa_name','crime_type','last_outcome_category','context']
                        ELSE ['type','date','part_of_a_policing_operation','policing_operation','latitude','longitude','gender','age_range','self_defined_ethnicity','officer_defined_ethnicity','legislation','object_of_search','outcome','outcome_linked_to_object_of_search','removal_of_more_than_outer_clothing'] END,
              lambda c: NOT coalesce(list_contains(norm, c), false)) AS missing_columns,
  coalesce(list_filter(norm, lambda h: NOT list_contains(CASE feed WHEN 'crime' THEN ['crime_id','month','reported_by','falls_within','longitude','latitude','location','lsoa_code','lsoa_name','crime_type','last_outcome_category','context']
                        ELSE ['type','date','part_of_a_policing_operation','policing_operation','latitude','longitude','gender','age_range','self_defined_ethnicity','officer_defined_ethnicity','legislation','object_of_search','outcome','outcome_linked_to_object_of_search','removal_of_more_than_outer_clothing'] END, h)), []) AS extra_columns
FROM hdr WHERE file_format = 'csv'
