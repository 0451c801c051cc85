SELECT grid_id, zone_name, obs_date, demand_mw, load_shed_mw, is_imputed, coalesce(is_peak, false) AS is_peak_day,
    max(obs_date) OVER (PARTITION BY grid_id) - obs_date < 7 AS is_final_week
FROM preprocess_demand
LEFT JOIN (SELECT DISTINCT grid_id, obs_date, true AS is_peak FROM peak_days) USING (grid_id, obs_date)
QUALIFY is_peak_day OR is_final_week
