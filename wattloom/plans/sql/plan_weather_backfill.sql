WITH days AS (
    SELECT grid_id, obs_date, CASE WHEN obs_date <= today - 5 THEN 'archive' ELSE 'recent' END AS feed,
        obs_date - (row_number() OVER (PARTITION BY grid_id ORDER BY obs_date))::INT AS run
    FROM missing_weather_days JOIN local_today USING (grid_id)
)
SELECT grid_id, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*)::INT AS day_count, feed
FROM days GROUP BY grid_id, feed, run
