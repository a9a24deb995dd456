SELECT
    pickup_date, vendor_id,
    count(*) AS total_trips,
    round(sum(total_amount)::DECIMAL(18, 6), 2)::DOUBLE AS total_revenue,
    round(avg(total_amount)::DECIMAL(18, 9), 2)::DOUBLE AS avg_revenue_per_trip,
    round(avg(trip_distance)::DECIMAL(18, 9), 2)::DOUBLE AS avg_trip_distance,
    round(avg(tip_amount)::DECIMAL(18, 9), 2)::DOUBLE AS avg_tip_amount,
    round(avg(passenger_count)::DECIMAL(18, 9), 2)::DOUBLE AS avg_passenger_count
FROM trips
GROUP BY ALL
