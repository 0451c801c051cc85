SELECT * EXCLUDE (zone_name) FROM extended_forecasts WHERE zone_name = 'National'
