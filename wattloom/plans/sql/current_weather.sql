SELECT grid_id, obs_date, weather_id,
    CASE WHEN isfinite(temperature_max_c) THEN temperature_max_c END AS temperature_max_c,
    CASE WHEN isfinite(temperature_min_c) THEN temperature_min_c END AS temperature_min_c,
    CASE WHEN isfinite(temperature_mean_c) THEN temperature_mean_c END AS temperature_mean_c,
    CASE WHEN isfinite(precipitation_mm) THEN precipitation_mm END AS precipitation_mm,
    CASE WHEN isfinite(rain_mm) THEN rain_mm END AS rain_mm
FROM weather_days
WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY grid_id, obs_date ORDER BY weather_id DESC) = 1
