SELECT trip_id, pickup_datetime, dropoff_datetime, trip_duration_minutes FROM enriched
