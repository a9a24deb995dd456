-- Every record with the silver columns, its datetimes as received, and whether it is valid.
SELECT
    * EXCLUDE (picked_up, dropped_off)
      REPLACE (picked_up AS pickup_datetime, dropped_off AS dropoff_datetime),
    date_diff('second', picked_up, dropped_off) / 60 AS trip_duration_minutes,
    CASE WHEN trip_distance > 0 THEN fare_amount / trip_distance END AS fare_per_mile,
    CASE WHEN trip_distance < 2 THEN 'short' WHEN trip_distance < 10 THEN 'medium'
         WHEN trip_distance < 30 THEN 'long' ELSE 'very_long' END AS distance_category,
    CASE WHEN hour(picked_up) BETWEEN 6 AND 9 THEN 'morning_rush'
         WHEN hour(picked_up) BETWEEN 10 AND 15 THEN 'daytime'
         WHEN hour(picked_up) BETWEEN 16 AND 19 THEN 'evening_rush' ELSE 'night' END AS time_of_day,
    hour(picked_up)::INT AS pickup_hour,
    CASE WHEN isodow(picked_up) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
    (dayofweek(picked_up) + 1)::INT AS pickup_dow,
    year(picked_up)::INT AS pickup_year,
    month(picked_up)::INT AS pickup_month,
    day(picked_up)::INT AS pickup_day,
    picked_up::DATE AS pickup_date,
    parsed.pickup_datetime AS raw_pickup_datetime,
    parsed.dropoff_datetime AS raw_dropoff_datetime,
    coalesce(
        dropped_off > picked_up AND passenger_count > 0
        AND fare_amount > 0 AND NOT isnan(fare_amount)
        AND trip_distance > 0 AND NOT isnan(trip_distance)
        AND pickup_latitude BETWEEN 40.4 AND 41.0 AND pickup_longitude BETWEEN -74.3 AND -73.6
        AND dropoff_latitude BETWEEN 40.4 AND 41.0 AND dropoff_longitude BETWEEN -74.3 AND -73.6,
        false
    ) AS is_valid
FROM (
    SELECT
        * EXCLUDE (p, d),
        CASE WHEN p::VARCHAR = pickup_datetime THEN p END AS picked_up,
        CASE WHEN d::VARCHAR = dropoff_datetime THEN d END AS dropped_off
    FROM (
        SELECT
            *,
            try_strptime(pickup_datetime || '!', '%Y-%m-%d %H:%M:%S!') AS p,
            try_strptime(dropoff_datetime || '!', '%Y-%m-%d %H:%M:%S!') AS d
        FROM bronze
    )
) AS parsed
