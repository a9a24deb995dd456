WITH recent AS (SELECT * FROM hourly WHERE pickup_date >= DATE '2023-03-02')
SELECT
    pickup_borough,
    sum(trip_count)::BIGINT AS total_trips,
    round(sum(total_revenue)::DECIMAL(18, 6), 2)::DOUBLE AS total_revenue,
    round(avg(avg_fare)::DECIMAL(18, 9), 2)::DOUBLE AS avg_fare,
    round((100 * total_trips / (SELECT sum(trip_count) FROM recent))::DECIMAL(18, 9), 2)::DOUBLE
        AS pct_of_all_trips
FROM recent
GROUP BY pickup_borough
ORDER BY total_trips DESC, pickup_borough NULLS FIRST
