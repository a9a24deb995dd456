-- The hourly demand table. Casting to a decimal first makes exact halves round away from zero.
SELECT
    pickup_date, pickup_hour, pickup_borough,
    count(*) AS trip_count,
    round(avg(fare_amount)::DECIMAL(18, 9), 2)::DOUBLE AS avg_fare,
    round(avg(trip_distance)::DECIMAL(18, 9), 2)::DOUBLE AS avg_distance,
    round(avg(trip_duration_minutes)::DECIMAL(18, 9), 2)::DOUBLE AS avg_duration_minutes,
    round(sum(total_amount)::DECIMAL(18, 6), 2)::DOUBLE AS total_revenue
FROM trips
GROUP BY ALL
