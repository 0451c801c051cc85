SELECT h.grid_id, zone_name, obs_date, lag_1_day, lag_2_day, lag_3_day, lag_7_day, lag_14_day, lag_21_day, lag_30_day,
    rolling_7_day_mean, rolling_14_day_mean, rolling_30_day_mean,
    day_of_week, month, day_of_month, day_of_year, is_weekend, is_holiday, trend_days, demand_mw AS target_demand
FROM series_history h JOIN grid_calendar c ON c.grid_id = h.grid_id AND c.day = h.obs_date
WHERE is_real
