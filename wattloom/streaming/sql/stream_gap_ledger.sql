WITH spans AS (SELECT grid_id, min(obs_date) AS first_date, max(obs_date) AS last_date FROM observed_days GROUP BY ALL),
days AS (
    SELECT grid_id, last_date,
        unnest(generate_series(first_date, greatest(last_date, today), INTERVAL 1 DAY))::DATE AS obs_date
    FROM spans JOIN local_today USING (grid_id)
)
SELECT grid_id, obs_date AS gap_date, if(obs_date < last_date, 'historical_missing', 'not_yet_available') AS gap_status
FROM days ANTI JOIN observed_days USING (grid_id, obs_date)
