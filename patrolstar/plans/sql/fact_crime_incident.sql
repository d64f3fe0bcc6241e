SELECT * FROM fact_crime_incident
