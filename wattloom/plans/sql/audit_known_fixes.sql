WITH matched AS (
    SELECT f.grid_id, f.zone_name, f.obs_date, fix_kind, r.reading_id,
        CASE fix_kind WHEN 'demand' THEN r.demand_mw ELSE r.load_shed_mw END AS old_mw,
        CASE WHEN r.reading_id IS NULL THEN NULL
            WHEN fix_kind = 'load_shed' THEN (p.load_shed_mw + n.load_shed_mw) / 2
            WHEN isfinite(f.demand_mw) THEN f.demand_mw END AS fixed_mw
    FROM known_fixes f
    LEFT JOIN current_readings r ON r.grid_id = f.grid_id AND r.zone_name = f.zone_name AND r.obs_date = f.obs_date
    LEFT JOIN current_readings p ON p.grid_id = f.grid_id AND p.zone_name = f.zone_name AND p.obs_date = f.obs_date - 1
    LEFT JOIN current_readings n ON n.grid_id = f.grid_id AND n.zone_name = f.zone_name AND n.obs_date = f.obs_date + 1
)
SELECT grid_id, zone_name, obs_date, fix_kind,
    CASE WHEN reading_id IS NULL THEN 'no_reading' WHEN fixed_mw IS NULL THEN 'no_value' ELSE 'applied' END AS outcome,
    old_mw, coalesce(fixed_mw, old_mw) AS new_mw
FROM matched
