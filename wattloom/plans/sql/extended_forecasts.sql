-- The anchored paths of zones and totals with their labels. Totals end at their grid's tomorrow.
SELECT grid_id, zone_name, horizon_day, origin_date, origin_demand_mw, forecast_date,
    if(horizon_day = 1, 'anchor', 'bridge') AS forecast_mode, anchor_strategy, predicted_demand_mw,
    NULL::DOUBLE AS actual_demand_mw, false AS actual_available,
    if(horizon_day = 1, 'real_data_anchored', 'recursive_estimate') AS forecast_status,
    if(horizon_day = 1, coalesce(anchor_model_name, 'persistence_baseline'), bridge_model_name) AS model_name,
    if(horizon_day = 1, anchor_alias, bridge_alias) AS model_alias, true AS validated_horizon
FROM forecast_paths JOIN model_catalog USING (grid_id, zone_name) JOIN local_today USING (grid_id)
WHERE is_anchored AND (zone_name != 'National' OR horizon_day = 1 OR forecast_date <= today + 1)
