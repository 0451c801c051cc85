-- Each grid's date at the default run time.
SELECT grid_id, timezone(time_zone, TIMESTAMPTZ '2026-09-28 03:17:00+00')::DATE AS today
FROM grids
