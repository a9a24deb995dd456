-- All trip records, with the load time as a plain UTC timestamp.
SELECT * REPLACE (make_timestamp(epoch_us(ingested_at)) AS ingested_at) FROM bronze_trips
