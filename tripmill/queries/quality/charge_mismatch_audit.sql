WITH cents AS (
    SELECT vendor_id, round(COLUMNS('_amount$')::DECIMAL(18, 6), 2) FROM trips
),
charges AS (
    SELECT *, fare_amount + coalesce(tip_amount, 0) + coalesce(tolls_amount, 0) AS due FROM cents
)
SELECT
    vendor_id,
    count(*) AS trip_count,
    count(*) - count(total_amount) AS missing_total_trips,
    count(*) FILTER (total_amount < due) AS short_total_trips,
    sum(CASE WHEN total_amount IS NULL THEN due ELSE greatest(due - total_amount, 0) END)::DOUBLE
        AS shortfall
FROM charges
GROUP BY vendor_id
