SELECT trip_id, trip_distance, distance_category FROM enriched
