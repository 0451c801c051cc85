SELECT grid_id, zone_name, obs_date, row_number() OVER (PARTITION BY grid_id ORDER BY obs_date, zone_name) AS row_no,
    demand_mw, load_shed_mw, is_anomaly, is_imputed, is_interpolated
FROM preprocess_demand
