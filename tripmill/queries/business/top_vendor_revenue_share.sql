WITH ranked AS (
    SELECT
        pickup_date, vendor_id,
        row_number() OVER (PARTITION BY pickup_date ORDER BY count(*) DESC, vendor_id)
            <= (count(*) OVER (PARTITION BY pickup_date) + 9) // 10 AS is_top
    FROM trips
    WHERE vendor_id IS NOT NULL
    GROUP BY pickup_date, vendor_id
)
SELECT
    pickup_date,
    count(DISTINCT vendor_id) AS vendor_count,
    count(DISTINCT vendor_id) FILTER (is_top) AS top_vendor_count,
    coalesce(sum(total_amount::DECIMAL(18, 11)) FILTER (is_top), 0)::DOUBLE AS top_revenue,
    coalesce(sum(total_amount::DECIMAL(18, 11)), 0)::DOUBLE AS total_revenue,
    top_revenue / nullif(total_revenue, 0) AS revenue_share
FROM trips LEFT JOIN ranked USING (pickup_date, vendor_id)
GROUP BY pickup_date
