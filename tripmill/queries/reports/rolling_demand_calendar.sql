SELECT
    *,
    lag(daily_trips, 1) OVER week AS trips_lag_1d,
    lag(daily_trips, 7) OVER week AS trips_lag_7d,
    round((avg(daily_trips) OVER week)::DECIMAL(18, 9), 2)::DOUBLE AS rolling_7d_avg,
    round((stddev_samp(daily_trips) OVER week)::DECIMAL(18, 9), 2)::DOUBLE AS rolling_7d_stddev,
    abs(daily_trips - avg(daily_trips) OVER week) > 2 * stddev_samp(daily_trips) OVER week + 1e-9
        AS is_demand_anomaly
FROM calendar
WINDOW week AS (PARTITION BY pickup_borough, pickup_hour ORDER BY pickup_date ROWS 6 PRECEDING)
QUALIFY pickup_date >= DATE '2023-01-01'
