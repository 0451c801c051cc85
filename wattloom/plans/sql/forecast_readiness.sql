WITH issued AS (
    SELECT grid_id, zone_name, count(*)::INT AS days, max(forecast_date) AS last_date
    FROM extended_forecasts GROUP BY ALL
),
starts AS (SELECT grid_id, min(obs_date) AS first_date FROM total_series GROUP BY ALL)
SELECT grid_id, zone_name, anchor_strategy, origin_date, coalesce(days, 0) AS forecast_days,
    coalesce(last_date > today, false) AS reaches_tomorrow,
    CASE WHEN days > 0 THEN NULL
        WHEN origin_date IS NULL THEN 'no_origin'
        WHEN anchor_strategy = 'ridge' AND anchor_version IS NULL THEN 'no_anchor_model'
        WHEN bridge_version IS NULL THEN 'no_bridge_model'
        WHEN origin_date - first_date < 30 THEN 'short_history'
        ELSE 'no_weather_at_origin' END AS obstacle
FROM model_catalog
JOIN local_today USING (grid_id)
LEFT JOIN starts USING (grid_id)
LEFT JOIN forecast_origins USING (grid_id, zone_name)
LEFT JOIN issued USING (grid_id, zone_name)
