SELECT
    CASE WHEN is_valid THEN 'silver' ELSE 'rejected' END AS target,
    trip_id, source_file, pickup_datetime, trip_duration_minutes,
    distance_category, time_of_day, day_type
FROM enriched
