SELECT
    trip_id, passenger_count, trip_distance, pickup_hour, pickup_dow, pickup_borough,
    dropoff_borough, time_of_day, day_type, distance_category,
    round((trip_distance / trip_duration_minutes)::DECIMAL(18, 9), 3)::DOUBLE
        AS speed_miles_per_min,
    coalesce(pickup_borough = dropoff_borough, false)::INT AS same_borough,
    (time_of_day LIKE '%rush')::INT AS is_rush_hour,
    fare_amount AS target_fare
FROM trips
WHERE pickup_date >= DATE '2023-01-01'
