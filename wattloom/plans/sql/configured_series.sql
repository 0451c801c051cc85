-- Every zone and total with the strategy of its next-day forecast.
SELECT grid_id, zone_name, strategy AS anchor_strategy FROM grid_zones
UNION ALL
SELECT grid_id, 'National', 'ridge' FROM grids
