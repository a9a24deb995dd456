-- The valid trips.
SELECT * EXCLUDE (raw_pickup_datetime, raw_dropoff_datetime, is_valid) FROM enriched WHERE is_valid
