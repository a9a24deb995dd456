SELECT
    day_type, hour_band, trip_count,
    total / trip_count AS avg_fare_per_mile,
    avg_fare_per_mile / (sum(total) OVER rest / sum(trip_count) OVER rest) AS ratio_to_rest
FROM (
    SELECT
        day_type,
        CASE WHEN pickup_hour >= 22 OR pickup_hour < 2 THEN 'late_night' ELSE time_of_day END
            AS hour_band,
        count(*) AS trip_count,
        sum(fare_amount / trip_distance) AS total
    FROM trips
    GROUP BY ALL
)
WINDOW rest AS (ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING EXCLUDE CURRENT ROW)
