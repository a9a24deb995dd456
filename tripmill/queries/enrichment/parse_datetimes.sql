SELECT trip_id, raw_pickup_datetime, raw_dropoff_datetime, pickup_datetime, dropoff_datetime
FROM enriched
