WITH measured AS (
    SELECT *, unnest(['demand_mw', 'load_shed_mw']) AS measure, unnest([demand_mw, load_shed_mw]) AS mw
    FROM build_total_target
)
SELECT grid_id, measure,
    (row_number() OVER (PARTITION BY grid_id, measure ORDER BY round(mw, 6) DESC, obs_date))::INT AS peak_rank,
    obs_date, demand_mw, load_shed_mw
FROM measured QUALIFY peak_rank <= 10
