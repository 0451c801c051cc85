SELECT * FROM extended_forecasts WHERE zone_name != 'National'
