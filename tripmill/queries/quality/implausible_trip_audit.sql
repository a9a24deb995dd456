SELECT
    vendor_id,
    count(*) AS trip_count,
    count(*) FILTER (wrong_clock) AS wrong_clock_trips,
    count(*) FILTER (odd_duration) AS odd_duration_trips,
    count(*) FILTER (too_fast) AS too_fast_trips,
    count(*) FILTER (overfull) AS overfull_trips,
    count(*) FILTER (implausible) AS implausible_trips,
    round(coalesce(sum(total_amount) FILTER (implausible), 0)::DECIMAL(18, 6), 2)::DOUBLE
        AS implausible_revenue
FROM (
    SELECT
        vendor_id, total_amount,
        pickup_datetime NOT BETWEEN date_trunc('second', ingested_at) - INTERVAL 365 DAY
            AND ingested_at AS wrong_clock,
        trip_duration_minutes NOT BETWEEN 1 AND 240 AS odd_duration,
        trip_distance / trip_duration_minutes > 2 AS too_fast,
        passenger_count > 9 AS overfull,
        wrong_clock OR odd_duration OR too_fast OR overfull AS implausible
    FROM trips
)
GROUP BY vendor_id
