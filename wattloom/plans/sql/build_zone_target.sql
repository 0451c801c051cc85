SELECT t.grid_id, t.zone_name, t.obs_date, t.demand_mw, t.load_shed_mw, t.is_imputed, t.is_anomaly,
    n.demand_mw AS next_day_demand_mw, n.is_imputed AS next_day_is_imputed
FROM preprocess_demand t
JOIN preprocess_demand n ON n.grid_id = t.grid_id AND n.zone_name = t.zone_name AND n.obs_date = t.obs_date + 1
WHERE t.is_imputed = 0 AND n.is_imputed = 0
