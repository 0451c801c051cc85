WITH labels AS (
    SELECT grid_id, obs_date, next_day_demand_mw, min(obs_date) OVER (PARTITION BY grid_id) AS first_date
    FROM build_total_target
)
SELECT a.* EXCLUDE (zone_name, is_real) REPLACE ((a.obs_date - first_date)::INT AS trend_days), next_day_demand_mw
FROM anchor_rows a JOIN labels USING (grid_id, obs_date)
WHERE zone_name = 'National'
