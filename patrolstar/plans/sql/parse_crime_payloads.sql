SELECT * FROM api_crime
