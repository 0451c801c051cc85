SELECT grid_id, count(*) AS raw_rows, min(obs_date) AS first_date, max(obs_date) AS last_date,
    count(DISTINCT obs_date) AS approx_dates, count(DISTINCT (zone_name, obs_date)) AS approx_zone_days
FROM stripped_readings WHERE obs_date IS NOT NULL AND zone_name IS NOT NULL GROUP BY ALL
