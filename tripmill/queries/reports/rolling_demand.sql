SELECT
    pickup_date, pickup_hour, pickup_borough,
    trip_count AS daily_trips,
    lag(trip_count, 1) OVER week AS trips_lag_1d,
    lag(trip_count, 7) OVER week AS trips_lag_7d,
    round((avg(trip_count) OVER week)::DECIMAL(18, 9), 2)::DOUBLE AS rolling_7d_avg,
    round((stddev_samp(trip_count) OVER week)::DECIMAL(18, 9), 2)::DOUBLE AS rolling_7d_stddev,
    coalesce(
        abs(trip_count - avg(trip_count) OVER week) > 2 * stddev_samp(trip_count) OVER week + 1e-9,
        false
    ) AS is_demand_anomaly
FROM hourly
WINDOW week AS (PARTITION BY pickup_borough, pickup_hour ORDER BY pickup_date ROWS 6 PRECEDING)
QUALIFY pickup_date >= DATE '2023-01-01'
ORDER BY pickup_date DESC, pickup_hour, pickup_borough NULLS FIRST
