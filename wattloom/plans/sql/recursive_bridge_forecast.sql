SELECT * EXCLUDE (origin_demand_mw, is_anchored) FROM forecast_paths WHERE NOT is_anchored
