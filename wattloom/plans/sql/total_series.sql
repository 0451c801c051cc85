SELECT grid_id, obs_date, sum(demand_mw) AS demand_mw, sum(load_shed_mw) AS load_shed_mw, count(*) AS zone_count,
    sum(is_imputed)::BIGINT AS imputed_rows, imputed_rows = 0 AS is_real
FROM preprocess_demand GROUP BY grid_id, obs_date
