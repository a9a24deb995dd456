WITH examined AS (
    SELECT
        *,
        len(fields)::INT AS field_count,
        [
            place - 4 FOR place IN range(5, 15) IF len(fields) = 18 AND fields[place] <> '' AND NOT
            CASE WHEN place = 5
                THEN regexp_full_match(fields[5], '[+-]?\d+')
                    AND try_cast(fields[5] AS INT) IS NOT NULL
                ELSE regexp_full_match(fields[place], '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            END
        ][1] AS first_bad
    FROM csv_fields
)
SELECT
    file_name, line_no,
    CASE WHEN field_count < 18 THEN 'too_few_fields' WHEN field_count > 18 THEN 'too_many_fields'
         WHEN first_bad IS NOT NULL THEN 'bad_number' END AS reason,
    field_count,
    [
        'passenger_count', 'pickup_longitude', 'pickup_latitude', 'dropoff_longitude',
        'dropoff_latitude', 'trip_distance', 'fare_amount', 'tip_amount', 'tolls_amount',
        'total_amount'
    ][first_bad] AS bad_column,
    line_text
FROM examined
WHERE reason IS NOT NULL
