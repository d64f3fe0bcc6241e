SELECT * FROM stop_lsoa
