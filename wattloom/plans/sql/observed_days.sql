-- The days on which a known zone of the grid reported a finite demand.
SELECT DISTINCT grid_id, obs_date
FROM stripped_readings SEMI JOIN grid_zones USING (grid_id, zone_name)
WHERE obs_date IS NOT NULL AND isfinite(demand_mw)
