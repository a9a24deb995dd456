SELECT
    pickup_borough, dropoff_borough,
    time_of_day LIKE '%rush' AS is_rush_hour,
    count(*) AS trip_count,
    favg(fare_amount) AS avg_fare,
    fsum(trip_distance) / fsum(trip_duration_minutes) AS speed_miles_per_min,
    trip_count / sum(trip_count) OVER (PARTITION BY pickup_borough, is_rush_hour) AS share_of_origin
FROM trips
GROUP BY pickup_borough, dropoff_borough, is_rush_hour
