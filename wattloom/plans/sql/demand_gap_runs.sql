WITH absent AS (
    SELECT *, obs_date - (row_number() OVER (PARTITION BY grid_id, zone_name ORDER BY obs_date))::INT AS run
    FROM zone_calendar ANTI JOIN current_readings USING (grid_id, zone_name, obs_date)
)
SELECT grid_id, zone_name, min(obs_date) AS start_date, max(obs_date) AS end_date, count(*)::INT AS day_count,
    CASE WHEN start_date = first_date AND end_date = last_date THEN 'whole'
        WHEN start_date = first_date THEN 'leading'
        WHEN end_date = last_date THEN 'trailing'
        ELSE 'inner' END AS gap_kind
FROM absent GROUP BY grid_id, zone_name, first_date, last_date, run
