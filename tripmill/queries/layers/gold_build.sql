SELECT
    gold_table, pickup_date,
    count(*) AS row_count,
    sum(trip_count)::BIGINT AS trip_count,
    round(sum(total_revenue)::DECIMAL(18, 6), 2)::DOUBLE AS total_revenue
FROM (
    SELECT 'hourly_demand' AS gold_table, pickup_date, trip_count, total_revenue FROM hourly
    UNION ALL
    SELECT
        'driver_performance', pickup_date, count(*),
        round(sum(total_amount)::DECIMAL(18, 6), 2)::DOUBLE
    FROM trips
    GROUP BY pickup_date, vendor_id
    UNION ALL
    SELECT 'surge_analysis', NULL, trip_count, NULL FROM surge
)
GROUP BY gold_table, pickup_date
