SELECT
    source_file,
    count(*) AS total_records,
    count(*) FILTER (coalesce(fare_amount, 0) <= 0 OR isnan(fare_amount)) AS bad_fare,
    count(*) FILTER (coalesce(trip_distance, 0) <= 0 OR isnan(trip_distance)) AS bad_distance,
    count(*) FILTER (coalesce(passenger_count, 0) <= 0) AS bad_passengers,
    count(*) FILTER (trip_duration_minutes IS NULL) AS bad_datetime,
    count(*) FILTER (trip_duration_minutes <= 0) AS bad_duration,
    count(*) FILTER ((
        pickup_latitude BETWEEN 40.4 AND 41.0 AND pickup_longitude BETWEEN -74.3 AND -73.6
        AND dropoff_latitude BETWEEN 40.4 AND 41.0 AND dropoff_longitude BETWEEN -74.3 AND -73.6
    ) IS NOT TRUE) AS bad_coordinates,
    count(*) FILTER (NOT is_valid) AS rejected_records,
    rejected_records / total_records AS rejection_rate,
    rejected_records * 10 > total_records AS over_limit
FROM enriched
GROUP BY source_file
