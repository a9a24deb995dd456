SELECT
    CASE WHEN payment_type IN ('1', 'CRD') THEN 'card' WHEN payment_type IN ('2', 'CSH') THEN 'cash'
         ELSE 'other' END AS payment_class,
    count(*) AS trip_count,
    count(tip_amount) AS known_tip_trips,
    fsum(tip_amount) / fsum(fare_amount) FILTER (tip_amount IS NOT NULL) AS tip_rate
FROM trips
GROUP BY payment_class
