WITH events AS (
    SELECT vendor_id, pickup_datetime AS moment, 1 AS step FROM trips
    UNION ALL
    SELECT vendor_id, dropoff_datetime, -1 FROM trips
),
pickups AS (
    SELECT vendor_id, moment, sum(step) OVER (PARTITION BY vendor_id ORDER BY moment) AS under_way
    FROM events
    QUALIFY step = 1
)
SELECT
    vendor_id,
    moment::DATE AS pickup_date,
    count(*) AS trip_count,
    max(under_way)::BIGINT AS peak_trips,
    first(moment ORDER BY under_way DESC, moment) AS peak_at
FROM pickups
GROUP BY ALL
