-- The days of zones and totals, real or not, that have all 21 next-day features.
SELECT h.grid_id, zone_name, h.obs_date, day AS forecast_date, demand_mw, load_shed_mw,
    day_of_week, month, day_of_month, day_of_year, is_weekend, is_holiday, trend_days,
    temperature_max_c, temperature_min_c, temperature_mean_c, precipitation_mm, rain_mm,
    lag_1_day, lag_7_day, lag_14_day, rolling_7_day_mean, rolling_14_day_mean, rolling_30_day_mean,
    load_shed_lag_1_day, is_real
FROM series_history h
JOIN current_weather USING (grid_id, obs_date)
JOIN (SELECT *, day - 1 AS obs_date FROM grid_calendar) USING (grid_id, obs_date)
WHERE temperature_max_c + temperature_min_c + temperature_mean_c + precipitation_mm + rain_mm IS NOT NULL
