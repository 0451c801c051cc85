WITH flagged AS (
    SELECT grid_id, zone_name, obs_date, strategy IS NOT NULL AND obs_date IS NOT NULL AS is_usable
    FROM stripped_readings LEFT JOIN grid_zones USING (grid_id, zone_name)
),
incomplete AS (
    SELECT grid_id, obs_date FROM flagged f WHERE is_usable GROUP BY grid_id, obs_date
    HAVING count(DISTINCT zone_name) < (SELECT count(*) FROM grid_zones z WHERE z.grid_id = f.grid_id)
),
counts AS (
    SELECT grid_id, count(*) AS raw_rows, count(*) - count(obs_date) AS null_date_rows,
        count(obs_date) FILTER (NOT is_usable) AS unknown_zone_rows,
        count(*) FILTER (is_usable) - count(DISTINCT (zone_name, obs_date)) FILTER (is_usable) AS duplicate_rows,
        (SELECT count(*) FROM incomplete i WHERE i.grid_id = f.grid_id) AS incomplete_dates
    FROM flagged f GROUP BY grid_id
)
SELECT *, null_date_rows + unknown_zone_rows + duplicate_rows + incomplete_dates = 0 AS passed FROM counts
