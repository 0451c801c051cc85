SELECT grid_id, measure, count(*) AS value_count, avg(mw) AS mean_mw, stddev_samp(mw) AS std_mw, min(mw) AS min_mw,
    quantile_cont(mw, 0.25) AS p25_mw, quantile_cont(mw, 0.5) AS p50_mw, quantile_cont(mw, 0.75) AS p75_mw,
    max(mw) AS max_mw
FROM build_total_target UNPIVOT (mw FOR measure IN (demand_mw, load_shed_mw, next_day_demand_mw))
GROUP BY ALL
