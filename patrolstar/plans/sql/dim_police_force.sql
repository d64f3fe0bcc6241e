SELECT * FROM dim_police_force
