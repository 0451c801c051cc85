WITH expected AS (SELECT grid_id, count(*) AS zones_expected FROM grid_zones GROUP BY ALL)
SELECT grid_id, obs_date, count(r.demand_mw) AS zones_reported, zones_expected,
    sum(r.demand_mw) AS demand_mw, sum(load_shed_mw) AS load_shed_mw,
    CASE WHEN zones_reported < zones_expected THEN 'incomplete'
        WHEN bool_and(r.demand_mw < 50) THEN 'placeholder' ELSE 'complete' END AS verdict
FROM current_readings r JOIN expected USING (grid_id)
GROUP BY grid_id, obs_date, zones_expected
