SELECT grid_id, zone_name, count(*) AS scored_rows, avg(absolute_error_mw) AS mean_absolute_error_mw,
    avg(percentage_error) AS mean_percentage_error, max(absolute_error_mw) AS max_absolute_error_mw
FROM serve_history GROUP BY ALL
