SELECT grid_id, zone_name, obs_date, forecast_date, current_demand_mw, predicted_demand_mw,
    predicted_demand_mw - current_demand_mw AS change_mw, 100 * change_mw / current_demand_mw AS change_percent,
    'live_forecast' AS evaluation_scope, anchor_strategy, model_name, model_alias
FROM deployed_predictions WHERE NOT is_labelled AND current_demand_mw >= 50 AND predicted_demand_mw IS NOT NULL
QUALIFY obs_date = max(obs_date) OVER (PARTITION BY grid_id, zone_name)
