SELECT * FROM current_readings
