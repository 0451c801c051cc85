SELECT grid_id, min(obs_date) AS first_date, max(obs_date) AS last_date, count(DISTINCT obs_date) AS date_count,
    count(DISTINCT zone_name) AS zone_count, count(*) AS total_rows,
    count(*) FILTER (is_imputed = 0) AS real_rows, count(*) FILTER (is_imputed = 1) AS imputed_rows,
    count(DISTINCT obs_date) FILTER (is_imputed = 1) AS imputed_dates,
    date_count - count(DISTINCT obs_date) FILTER (is_imputed = 0) AS fully_imputed_dates,
    count(*) FILTER (is_interpolated = 1) AS interpolated_rows, count(*) FILTER (is_anomaly = 1) AS corrected_rows,
    (SELECT count(*) FROM grid_zones z WHERE z.grid_id = p.grid_id) - zone_count AS zones_left_out
FROM preprocess_demand p GROUP BY grid_id
