WITH fixes AS (
    SELECT grid_id, zone_name, obs_date, max(new_mw) FILTER (fix_kind = 'demand') AS fixed_demand,
        max(new_mw) FILTER (fix_kind = 'load_shed') AS fixed_shed
    FROM audit_known_fixes WHERE outcome = 'applied' GROUP BY ALL
),
days AS (
    SELECT grid_id, zone_name, obs_date, coalesce(fixed_demand, demand_mw) AS mw,
        coalesce(fixed_shed, load_shed_mw, 0) AS shed, fixed_demand, reading_id
    FROM zone_calendar
    LEFT JOIN current_readings USING (grid_id, zone_name, obs_date)
    LEFT JOIN fixes USING (grid_id, zone_name, obs_date)
),
neighboured AS (
    SELECT *, last_value(mw IGNORE NULLS) OVER earlier AS left_mw, last_value(mw IGNORE NULLS) OVER later AS right_mw,
        max(obs_date) FILTER (mw IS NOT NULL) OVER earlier AS left_date,
        min(obs_date) FILTER (mw IS NOT NULL) OVER later AS right_date
    FROM days
    WINDOW earlier AS (PARTITION BY grid_id, zone_name ORDER BY obs_date),
        later AS (PARTITION BY grid_id, zone_name ORDER BY obs_date DESC)
)
SELECT grid_id, zone_name, obs_date,
    coalesce(mw, left_mw + (right_mw - left_mw) * (obs_date - left_date) / (right_date - left_date), left_mw, right_mw)
        AS demand_mw,
    shed AS load_shed_mw, (fixed_demand IS NOT NULL)::INT AS is_anomaly,
    (reading_id IS NULL)::INT AS is_imputed, (mw IS NULL)::INT AS is_interpolated
FROM neighboured
WHERE coalesce(left_mw, right_mw) IS NOT NULL
