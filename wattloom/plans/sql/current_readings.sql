SELECT grid_id, zone_name, obs_date, reading_id,
    CASE WHEN isfinite(demand_mw) THEN demand_mw END AS demand_mw,
    CASE WHEN isfinite(load_shed_mw) THEN load_shed_mw END AS load_shed_mw
FROM stripped_readings SEMI JOIN grid_zones USING (grid_id, zone_name)
WHERE obs_date IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY grid_id, zone_name, obs_date ORDER BY reading_id DESC) = 1
