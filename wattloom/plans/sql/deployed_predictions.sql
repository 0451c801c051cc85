-- The deployed strategy applied to all inference rows and all labelled rows; null where a champion is lacking.
WITH candidates AS (
    SELECT *, false AS is_labelled FROM build_inference_features
    UNION ALL BY NAME SELECT *, true AS is_labelled FROM build_zone_features
    UNION ALL BY NAME SELECT *, 'National' AS zone_name, true AS is_labelled FROM build_total_features
),
inputs AS (
    UNPIVOT candidates
    ON COLUMNS(* EXCLUDE (grid_id, zone_name, obs_date, forecast_date, is_labelled, next_day_demand_mw))
    INTO NAME feature VALUE amount
),
terms AS (
    SELECT grid_id, zone_name, model_name, model_alias, intercept,
        unnest(features) AS feature, unnest(weights) AS weight
    FROM champion_models JOIN configured_series USING (grid_id, zone_name)
    WHERE model_role = 'anchor' AND anchor_strategy = 'ridge'
),
scored AS (
    SELECT grid_id, zone_name, obs_date, is_labelled, model_name, model_alias,
        max(intercept) + sum(weight * amount) AS mw
    FROM inputs JOIN terms USING (grid_id, zone_name, feature) GROUP BY ALL
)
SELECT grid_id, zone_name, obs_date, forecast_date, is_labelled, demand_mw AS current_demand_mw,
    next_day_demand_mw AS actual_demand_mw, anchor_strategy, model_name, model_alias,
    CASE anchor_strategy WHEN 'baseline' THEN demand_mw ELSE mw END AS predicted_demand_mw,
    CASE WHEN year(forecast_date) >= 2026 THEN 'holdout' ELSE 'retrospective_training_period' END AS evaluation_scope
FROM candidates
JOIN configured_series USING (grid_id, zone_name)
LEFT JOIN scored USING (grid_id, zone_name, obs_date, is_labelled)
