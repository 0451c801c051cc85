-- Every configured zone on every day from its grid's first reading to its last.
WITH spans AS (
    SELECT grid_id, min(obs_date) AS first_date, max(obs_date) AS last_date FROM current_readings GROUP BY ALL
)
SELECT grid_id, zone_name, first_date, last_date,
    unnest(generate_series(first_date, last_date, INTERVAL 1 DAY))::DATE AS obs_date
FROM grid_zones JOIN spans USING (grid_id)
