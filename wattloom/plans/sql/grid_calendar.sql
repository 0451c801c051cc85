-- The calendar features of each grid's days, running eight days past its last reading.
WITH days AS (
    SELECT grid_id, unnest(generate_series(min(obs_date), max(obs_date) + 8, INTERVAL 1 DAY))::DATE AS day
    FROM current_readings GROUP BY grid_id
)
SELECT grid_id, day, (isodow(day) - 1)::INT AS day_of_week, month(day)::INT AS month, day(day)::INT AS day_of_month,
    dayofyear(day)::INT AS day_of_year, (dayname(day) IN ('Friday', 'Saturday'))::INT AS is_weekend,
    EXISTS (SELECT 1 FROM holiday_dates h WHERE h.calendar_id = g.calendar_id AND holiday_date = day)::INT AS is_holiday
FROM days JOIN grids g USING (grid_id)
