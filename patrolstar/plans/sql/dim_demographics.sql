SELECT * FROM dim_demographics
