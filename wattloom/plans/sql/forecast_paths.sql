-- Eight days from every origin, once by the bridge alone and once after a direct first day. History is newest first.
WITH RECURSIVE starts AS (
    SELECT grid_id, zone_name, origin_date, origin_demand_mw, min(obs_date) AS first_date,
        list(demand_mw ORDER BY obs_date DESC)[1:30] AS past
    FROM forecast_origins JOIN series_days USING (grid_id, zone_name)
    WHERE obs_date <= origin_date GROUP BY grid_id, zone_name, origin_date, origin_demand_mw
),
bridges AS (
    SELECT grid_id, zone_name, intercept, map(features, weights) AS w FROM champion_models WHERE model_role = 'bridge'
),
seeds AS (
    SELECT *, false AS is_anchored, 0 AS horizon_day FROM starts
    UNION ALL
    SELECT s.* REPLACE (list_prepend(predicted_demand_mw, past) AS past), true, 1
    FROM starts s JOIN deployed_predictions USING (grid_id, zone_name)
    WHERE NOT is_labelled AND obs_date = origin_date AND model_name IS NOT NULL
    UNION ALL
    SELECT s.* REPLACE (list_prepend(origin_demand_mw, past) AS past), true, 1
    FROM starts s JOIN grid_zones USING (grid_id, zone_name) WHERE strategy = 'baseline'
),
paths AS (
    SELECT * FROM seeds SEMI JOIN bridges USING (grid_id, zone_name) WHERE len(past) >= 30
    UNION ALL
    SELECT p.* REPLACE (horizon_day + 1 AS horizon_day, list_prepend(
        intercept + w['lag_1_day'] * past[1] + w['lag_2_day'] * past[2] + w['lag_3_day'] * past[3]
        + w['lag_7_day'] * past[7] + w['lag_14_day'] * past[14] + w['lag_21_day'] * past[21]
        + w['lag_30_day'] * past[30]
        + w['rolling_7_day_mean'] * list_avg(past[1:7]) + w['rolling_14_day_mean'] * list_avg(past[1:14])
        + w['rolling_30_day_mean'] * list_avg(past[1:30]) + w['day_of_week'] * day_of_week + w['month'] * month
        + w['day_of_month'] * day_of_month + w['day_of_year'] * day_of_year + w['is_weekend'] * is_weekend
        + w['is_holiday'] * is_holiday + w['trend_days'] * (day - first_date), past) AS past)
    FROM paths p
    JOIN bridges USING (grid_id, zone_name)
    JOIN grid_calendar c ON c.grid_id = p.grid_id AND c.day = origin_date + horizon_day + 1
    WHERE horizon_day < 8
)
SELECT grid_id, zone_name, horizon_day, origin_date, origin_demand_mw, origin_date + horizon_day AS forecast_date,
    past[1] AS predicted_demand_mw, is_anchored
FROM paths WHERE horizon_day > 0
