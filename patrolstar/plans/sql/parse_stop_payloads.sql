SELECT * FROM api_stops
