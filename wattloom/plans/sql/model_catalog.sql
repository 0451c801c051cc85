SELECT s.*, a.model_name AS anchor_model_name, a.model_version AS anchor_version, a.alpha AS anchor_alpha,
    a.model_alias AS anchor_alias, a.recorded.cv_mape AS cv_mape, a.recorded.holdout_mape AS holdout_mape,
    b.model_name AS bridge_model_name, b.model_version AS bridge_version, b.alpha AS bridge_alpha,
    b.model_alias AS bridge_alias, b.recorded.backtest_mape AS backtest_mape, 8 AS validated_max_horizon_days
FROM configured_series s
LEFT JOIN champion_models a
    ON a.grid_id = s.grid_id AND a.zone_name = s.zone_name AND a.model_role = 'anchor' AND anchor_strategy = 'ridge'
LEFT JOIN champion_models b ON b.grid_id = s.grid_id AND b.zone_name = s.zone_name AND b.model_role = 'bridge'
