SELECT
    trip_id, ingested_at, pickup_datetime, total_amount,
    CASE WHEN trip_id IS NULL THEN 1 ELSE count(*) OVER (PARTITION BY trip_id) END AS row_count
FROM trips
QUALIFY trip_id IS NULL OR row_number() OVER (
    PARTITION BY trip_id
    ORDER BY ingested_at DESC, pickup_datetime DESC, total_amount DESC NULLS LAST
) = 1
