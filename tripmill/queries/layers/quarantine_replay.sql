WITH formats AS (
    SELECT
        *,
        '(\d{4}-\d\d-\d\d[ T]|\d\d/\d\d/\d{4} )\d\d:\d\d:\d\d' AS shape
    FROM enriched
    WHERE NOT is_valid
),
judged AS (
    SELECT
        *,
        CASE WHEN regexp_full_match(raw_pickup_datetime, shape) THEN try_strptime(
            raw_pickup_datetime, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y %H:%M:%S']
        ) END AS picked_up,
        CASE WHEN regexp_full_match(raw_dropoff_datetime, shape) THEN try_strptime(
            raw_dropoff_datetime, ['%Y-%m-%d %H:%M:%S', '%Y-%m-%dT%H:%M:%S', '%m/%d/%Y %H:%M:%S']
        ) END AS dropped_off
    FROM formats
),
repaired AS (
    -- In this city a latitude is positive and a longitude negative.
    SELECT
        trip_id, source_file, picked_up AS pickup_datetime, dropped_off AS dropoff_datetime,
        least(pickup_longitude, pickup_latitude) AS pickup_longitude,
        greatest(pickup_longitude, pickup_latitude) AS pickup_latitude,
        least(dropoff_longitude, dropoff_latitude) AS dropoff_longitude,
        greatest(dropoff_longitude, dropoff_latitude) AS dropoff_latitude,
        judged.pickup_datetime IS NULL OR judged.dropoff_datetime IS NULL AS fixed_datetime,
        judged.pickup_latitude < 0 OR judged.dropoff_latitude < 0 AS fixed_coordinates
    FROM judged
    WHERE dropped_off > picked_up AND year(picked_up) > 0 AND passenger_count > 0
        AND fare_amount > 0 AND NOT isnan(fare_amount)
        AND trip_distance > 0 AND NOT isnan(trip_distance)
)
SELECT * FROM repaired
WHERE pickup_latitude BETWEEN 40.4 AND 41.0 AND pickup_longitude BETWEEN -74.3 AND -73.6
    AND dropoff_latitude BETWEEN 40.4 AND 41.0 AND dropoff_longitude BETWEEN -74.3 AND -73.6
