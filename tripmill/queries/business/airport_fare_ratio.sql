SELECT
    CASE WHEN rate_code = '1' THEN 'standard' WHEN rate_code IN ('2', '3') THEN 'airport'
         ELSE 'other' END AS rate_class,
    count(*) AS trip_count,
    favg(fare_amount) AS avg_fare,
    avg_fare / (SELECT favg(fare_amount) FROM trips WHERE rate_code = '1') AS ratio_to_standard
FROM trips
GROUP BY rate_class
