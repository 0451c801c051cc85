SELECT grid_id, obs_date, forecast_date, current_demand_mw, predicted_demand_mw
FROM deployed_predictions WHERE NOT is_labelled AND zone_name = 'National' AND predicted_demand_mw IS NOT NULL
QUALIFY obs_date = max(obs_date) OVER (PARTITION BY grid_id)
