SELECT
    *,
    round(
        least(avg_fare / (SELECT quantile_disc(fare_amount, 0.5) FROM trips), 3)::DECIMAL(18, 9), 2
    )::DOUBLE AS surge_multiplier,
    rank() OVER (PARTITION BY pickup_borough ORDER BY avg_fare DESC) = 1 AS is_borough_peak
FROM (
    SELECT
        pickup_borough, pickup_dow, time_of_day,
        count(*) AS trip_count,
        round(avg(fare_amount)::DECIMAL(18, 9), 2)::DOUBLE AS avg_fare
    FROM trips
    GROUP BY ALL
)
