SELECT grid_id,
    CASE WHEN year(obs_date) <= 2024 THEN 'train' WHEN year(obs_date) = 2025 THEN 'validation' ELSE 'test' END
        AS split_name,
    count(*) AS day_count, avg(demand_mw) AS mean_mw, median(demand_mw) AS median_mw,
    min(demand_mw) AS min_mw, max(demand_mw) AS max_mw
FROM build_total_target GROUP BY ALL
