SELECT *, CASE WHEN fare_amount > q3_fare THEN 'high' ELSE 'low' END AS side
FROM (
    SELECT
        trip_id, vendor_id, pickup_datetime, fare_amount,
        quantile_disc(fare_amount, 0.25) OVER peers AS q1_fare,
        quantile_disc(fare_amount, 0.75) OVER peers AS q3_fare
    FROM trips
    WINDOW peers AS (PARTITION BY floor(trip_distance), time_of_day)
)
WHERE greatest(fare_amount - q3_fare, q1_fare - fare_amount)::DECIMAL(18, 6)
    > 3 * (q3_fare - q1_fare)::DECIMAL(18, 6)
