SELECT t.grid_id, t.obs_date, t.demand_mw, t.load_shed_mw, t.imputed_rows,
    n.demand_mw AS next_day_demand_mw, n.imputed_rows AS next_day_imputed_rows
FROM total_series t JOIN total_series n ON n.grid_id = t.grid_id AND n.obs_date = t.obs_date + 1
WHERE t.imputed_rows < t.zone_count AND n.imputed_rows < n.zone_count
