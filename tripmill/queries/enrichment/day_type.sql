SELECT trip_id, pickup_datetime, pickup_dow, day_type FROM enriched
