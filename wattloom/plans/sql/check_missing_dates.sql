WITH expected AS (
    SELECT grid_id, unnest(generate_series(DATE '2020-01-01', DATE '2026-09-24', INTERVAL 1 DAY))::DATE AS obs_date
    FROM grids
)
SELECT grid_id, strftime(obs_date, '%d-%m-%Y') AS missing_date,
    DATE '2026-09-24' - DATE '2020-01-01' + 1 AS expected_dates,
    (SELECT count(DISTINCT r.obs_date) FROM demand_readings r WHERE r.grid_id = e.grid_id) AS available_dates,
    count(*) OVER (PARTITION BY grid_id) AS missing_dates
FROM expected e ANTI JOIN demand_readings USING (grid_id, obs_date)
