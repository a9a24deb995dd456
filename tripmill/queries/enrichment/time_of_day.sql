SELECT trip_id, pickup_datetime, pickup_hour, time_of_day FROM enriched
