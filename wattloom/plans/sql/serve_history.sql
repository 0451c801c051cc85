SELECT grid_id, zone_name, forecast_date, actual_demand_mw, predicted_demand_mw,
    abs(predicted_demand_mw - actual_demand_mw) AS absolute_error_mw,
    coalesce(100 * absolute_error_mw / nullif(actual_demand_mw, 0), 0) AS percentage_error, evaluation_scope
FROM deployed_predictions WHERE is_labelled AND predicted_demand_mw IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY grid_id, zone_name ORDER BY forecast_date DESC) <= 90
