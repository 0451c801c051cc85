WITH ends AS (SELECT grid_id, max(obs_date) AS target_end FROM demand_readings WHERE obs_date IS NOT NULL GROUP BY ALL),
gaps AS (
    SELECT grid_id, count(*) AS absent, min(obs_date) AS first_missing_date FROM missing_weather_days GROUP BY ALL
),
reported AS (
    SELECT grid_id, count(obs_date) - count(DISTINCT obs_date) AS repeats, max(obs_date) AS last_weather_date
    FROM weather_days GROUP BY ALL
)
SELECT grid_id, target_end, coalesce(absent, 0) AS missing_dates, first_missing_date,
    coalesce(repeats, 0) AS duplicate_rows, last_weather_date,
    last_weather_date IS NULL OR last_weather_date < target_end AS is_stale,
    count(obs_date) - count(temperature_max_c) AS null_temperature_max_c,
    count(obs_date) - count(temperature_min_c) AS null_temperature_min_c,
    count(obs_date) - count(temperature_mean_c) AS null_temperature_mean_c,
    count(obs_date) - count(precipitation_mm) AS null_precipitation_mm,
    count(obs_date) - count(rain_mm) AS null_rain_mm,
    missing_dates = 0 AND duplicate_rows = 0 AND NOT is_stale AS passed
FROM ends LEFT JOIN gaps USING (grid_id) LEFT JOIN reported USING (grid_id) LEFT JOIN current_weather USING (grid_id)
GROUP BY grid_id, target_end, absent, first_missing_date, repeats, last_weather_date
