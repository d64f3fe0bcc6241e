SELECT * FROM current_deliveries
