SELECT grid_id, day AS gap_date, arg_max(coalesce(gap_status, 'missing'), entry_id) AS gap_status
FROM (
    SELECT *, CASE
        WHEN regexp_full_match(gap_date, '\d{4}-\d\d-\d\d') THEN try_strptime(gap_date, '%Y-%m-%d')
        WHEN regexp_full_match(gap_date, '\d\d-\d\d-\d{4}') THEN try_strptime(gap_date, '%d-%m-%Y')
    END::DATE AS day
    FROM gap_ledger
)
WHERE year(day) >= 1
GROUP BY grid_id, day
