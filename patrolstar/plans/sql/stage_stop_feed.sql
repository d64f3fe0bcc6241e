SELECT * FROM stage_stops
