SELECT grid_id, zone_name, obs_date, demand_mw,
    max(demand_mw) OVER (series RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS lag_1_day,
    max(demand_mw) OVER (series RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING) AS lag_7_day,
    max(demand_mw) OVER (series RANGE BETWEEN 14 PRECEDING AND 14 PRECEDING) AS lag_14_day,
    max(load_shed_mw) OVER (series RANGE BETWEEN 1 PRECEDING AND 1 PRECEDING) AS load_shed_lag_1_day,
    CASE WHEN count(demand_mw) OVER last_7 = 7 THEN avg(demand_mw) OVER last_7 END AS rolling_7_day_mean,
    CASE WHEN count(demand_mw) OVER last_14 = 14 THEN avg(demand_mw) OVER last_14 END AS rolling_14_day_mean,
    CASE WHEN count(demand_mw) OVER last_30 = 30 THEN avg(demand_mw) OVER last_30 END AS rolling_30_day_mean
FROM current_readings
WINDOW series AS (PARTITION BY grid_id, zone_name ORDER BY obs_date - DATE '1970-01-01'),
    last_7 AS (series RANGE BETWEEN 7 PRECEDING AND 1 PRECEDING),
    last_14 AS (series RANGE BETWEEN 14 PRECEDING AND 1 PRECEDING),
    last_30 AS (series RANGE BETWEEN 30 PRECEDING AND 1 PRECEDING)
