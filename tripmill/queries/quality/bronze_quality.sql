SELECT
    count(*) AS total_records,
    count(*) - count(trip_id) AS null_trip_ids,
    round((null_trip_ids / greatest(total_records, 1))::DECIMAL(18, 9), 4)::DOUBLE AS null_rate
FROM bronze
