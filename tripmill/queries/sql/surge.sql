-- The surge table.
SELECT
    *,
    round(
        least(avg_fare / (SELECT quantile_disc(fare_amount, 0.5) FROM trips), 3)::DECIMAL(18, 9), 2
    )::DOUBLE AS surge_multiplier,
    time_of_day LIKE '%rush' AS is_peak_hour
FROM (
    SELECT
        pickup_hour, day_type, time_of_day,
        count(*) AS trip_count,
        round(avg(fare_amount)::DECIMAL(18, 9), 2)::DOUBLE AS avg_fare,
        round(quantile_disc(fare_amount, 0.5)::DECIMAL(18, 9), 2)::DOUBLE AS median_fare_approx
    FROM trips
    GROUP BY ALL
)
