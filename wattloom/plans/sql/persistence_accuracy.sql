WITH starts AS (SELECT *, unnest(range(1, 9))::INT AS horizon_day FROM series_days WHERE is_real)
SELECT s.grid_id, s.zone_name, horizon_day, count(*) AS samples, avg(abs(s.demand_mw - a.demand_mw)) AS mae,
    sqrt(avg((s.demand_mw - a.demand_mw) ** 2)) AS rmse,
    100 * avg(abs((s.demand_mw - a.demand_mw) / nullif(a.demand_mw, 0))) AS mape
FROM starts s
JOIN series_days a ON a.grid_id = s.grid_id AND a.zone_name = s.zone_name AND a.obs_date = s.obs_date + horizon_day
WHERE a.is_real GROUP BY ALL
