-- Every day of every zone and total.
SELECT grid_id, zone_name, obs_date, demand_mw, load_shed_mw, is_imputed = 0 AS is_real FROM preprocess_demand
UNION ALL
SELECT grid_id, 'National', obs_date, demand_mw, load_shed_mw, is_real FROM total_series
