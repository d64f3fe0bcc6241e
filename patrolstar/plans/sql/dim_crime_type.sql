SELECT * FROM dim_crime_type
