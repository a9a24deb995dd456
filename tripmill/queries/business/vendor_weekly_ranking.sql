WITH weeks AS (
    SELECT
        date_trunc('week', pickup_date)::DATE AS week_start,
        vendor_id,
        count(*) AS trip_count,
        count(DISTINCT pickup_date)::INT AS active_days,
        round((coalesce(sum(total_amount), 0))::DECIMAL(18, 6), 2)::DOUBLE AS revenue,
        (rank() OVER (PARTITION BY week_start ORDER BY revenue DESC))::INT AS revenue_rank
    FROM trips
    WHERE vendor_id IS NOT NULL
    GROUP BY week_start, vendor_id
)
SELECT weeks.*, earlier.revenue AS previous_revenue, earlier.revenue_rank AS previous_rank
FROM weeks
LEFT JOIN weeks AS earlier
    ON earlier.vendor_id = weeks.vendor_id AND earlier.week_start = weeks.week_start - 7
