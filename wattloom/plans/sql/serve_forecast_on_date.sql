WITH labelled AS (SELECT * EXCLUDE (anchor_strategy) FROM deployed_predictions WHERE is_labelled),
ranges AS (
    SELECT grid_id, zone_name, min(forecast_date) AS first_date, max(forecast_date) AS last_date
    FROM labelled GROUP BY ALL
),
matched AS (
    SELECT *, CASE WHEN anchor_strategy IS NULL THEN 'unknown_zone' WHEN obs_date IS NULL THEN 'no_data'
        WHEN predicted_demand_mw IS NULL THEN 'no_model' ELSE 'ok' END AS outcome
    FROM (SELECT DISTINCT request_id, grid_id, zone_name, forecast_date FROM forecast_requests)
    LEFT JOIN configured_series USING (grid_id, zone_name)
    LEFT JOIN ranges USING (grid_id, zone_name)
    LEFT JOIN labelled USING (grid_id, zone_name, forecast_date)
)
SELECT request_id, outcome, first_date AS available_start, last_date AS available_end
FROM matched WHERE outcome = 'no_data'
UNION ALL BY NAME
SELECT request_id, outcome FROM matched WHERE outcome IN ('unknown_zone', 'no_model')
UNION ALL BY NAME
SELECT request_id, outcome, current_demand_mw, actual_demand_mw, predicted_demand_mw,
    predicted_demand_mw - current_demand_mw AS change_mw,
    coalesce(100 * change_mw / nullif(current_demand_mw, 0), 0) AS change_percent,
    predicted_demand_mw - actual_demand_mw AS forecast_error_mw, abs(forecast_error_mw) AS absolute_error_mw,
    coalesce(100 * absolute_error_mw / nullif(actual_demand_mw, 0), 0) AS percentage_error, evaluation_scope
FROM matched WHERE outcome = 'ok'
