WITH fates AS (
    SELECT grid_id, zone_name, CASE
        WHEN p.is_imputed = 1 THEN 'imputed'
        WHEN t.next_day_demand_mw IS NULL THEN 'label'
        WHEN obs_date - min(obs_date) OVER (PARTITION BY grid_id) < 30 THEN 'history'
        WHEN f.next_day_demand_mw IS NULL THEN 'weather'
        WHEN year(obs_date) <= 2024 THEN 'train'
        WHEN year(obs_date) = 2025 THEN 'validation'
        ELSE 'test' END AS fate
    FROM preprocess_demand p
    LEFT JOIN build_zone_target t USING (grid_id, zone_name, obs_date)
    LEFT JOIN build_zone_features f USING (grid_id, zone_name, obs_date)
)
SELECT grid_id, zone_name, count(*) AS panel_rows,
    count(*) FILTER (fate = 'imputed') AS dropped_imputed, count(*) FILTER (fate = 'label') AS dropped_label,
    count(*) FILTER (fate = 'history') AS dropped_history, count(*) FILTER (fate = 'weather') AS dropped_weather,
    count(*) FILTER (fate = 'train') AS training_rows, count(*) FILTER (fate = 'validation') AS validation_rows,
    count(*) FILTER (fate = 'test') AS test_rows
FROM fates GROUP BY ALL
