SELECT * FROM stage_crime
