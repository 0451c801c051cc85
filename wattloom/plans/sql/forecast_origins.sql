WITH days AS (SELECT *, max(obs_date) OVER (PARTITION BY grid_id) AS last_date FROM series_days)
SELECT grid_id, zone_name, max(obs_date) AS origin_date, arg_max(demand_mw, obs_date) AS origin_demand_mw,
    min(last_date - obs_date)::INT AS days_behind
FROM days WHERE is_real AND demand_mw >= CASE zone_name WHEN 'National' THEN 450 ELSE 50 END
GROUP BY ALL
