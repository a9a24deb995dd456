SELECT
    pickup_date, vendor_id,
    count(*) AS total_trips,
    round((coalesce(sum(total_amount), 0))::DECIMAL(18, 6), 2)::DOUBLE AS total_revenue
FROM (
    SELECT * FROM trips
    WHERE trip_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY trip_id
        ORDER BY ingested_at DESC, pickup_datetime DESC,
            total_amount DESC NULLS LAST, vendor_id DESC NULLS LAST
    ) = 1
)
GROUP BY ALL
