SELECT a.* EXCLUDE (is_real), next_day_demand_mw
FROM anchor_rows a JOIN build_zone_target USING (grid_id, zone_name, obs_date)
