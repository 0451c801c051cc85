WITH candidates AS (
    SELECT grid_id, zone_name, obs_date AS origin_date, if(zone_name = 'National', 14, 8) AS horizon_days,
        demand_mw AS origin_demand_mw
    FROM series_days WHERE obs_date >= DATE '2025-01-01' AND (obs_date - DATE '2025-01-01') % 7 = 0
),
needed AS (SELECT *, origin_date + unnest(generate_series(0, horizon_days))::INT AS obs_date FROM candidates)
SELECT grid_id, zone_name, origin_date, horizon_days, origin_demand_mw
FROM needed JOIN series_days USING (grid_id, zone_name, obs_date)
WHERE is_real GROUP BY ALL HAVING count(*) = horizon_days + 1
