-- The days that have thirty days before them, with their lags, trailing means and trend.
SELECT *, (obs_date - min(obs_date) OVER series)::INT AS trend_days,
    lag(demand_mw, 1) OVER series AS lag_1_day, lag(demand_mw, 2) OVER series AS lag_2_day,
    lag(demand_mw, 3) OVER series AS lag_3_day, lag(demand_mw, 7) OVER series AS lag_7_day,
    lag(demand_mw, 14) OVER series AS lag_14_day, lag(demand_mw, 21) OVER series AS lag_21_day,
    lag(demand_mw, 30) OVER series AS lag_30_day, lag(load_shed_mw) OVER series AS load_shed_lag_1_day,
    avg(demand_mw) OVER (series ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS rolling_7_day_mean,
    avg(demand_mw) OVER (series ROWS BETWEEN 14 PRECEDING AND 1 PRECEDING) AS rolling_14_day_mean,
    avg(demand_mw) OVER (series ROWS BETWEEN 30 PRECEDING AND 1 PRECEDING) AS rolling_30_day_mean
FROM series_days
WINDOW series AS (PARTITION BY grid_id, zone_name ORDER BY obs_date)
QUALIFY lag_30_day IS NOT NULL
