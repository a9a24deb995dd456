SELECT trip_id, fare_amount, trip_distance, fare_per_mile FROM enriched
