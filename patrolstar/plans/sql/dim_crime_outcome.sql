SELECT * FROM dim_crime_outcome
