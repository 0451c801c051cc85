-- The days from the start of history through a grid's last demand date that have no weather row.
WITH expected AS (
    SELECT grid_id, unnest(generate_series(DATE '2020-01-01', max(obs_date), INTERVAL 1 DAY))::DATE AS obs_date
    FROM demand_readings GROUP BY grid_id
)
SELECT * FROM expected ANTI JOIN weather_days USING (grid_id, obs_date)
