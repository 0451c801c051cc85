WITH latest AS (SELECT grid_id, max(obs_date) AS latest_date FROM observed_days GROUP BY ALL),
days AS (
    SELECT grid_id, unnest(generate_series(latest_date + 1, today, INTERVAL 1 DAY))::DATE AS probe_date, latest_date
    FROM latest JOIN local_today USING (grid_id)
)
SELECT d.*, strftime(probe_date, '%d-%m-%Y') AS request_text,
    coalesce(gap_status = 'not_yet_available', false) AS was_pending
FROM days d LEFT JOIN load_gap_ledger l ON l.grid_id = d.grid_id AND l.gap_date = d.probe_date
