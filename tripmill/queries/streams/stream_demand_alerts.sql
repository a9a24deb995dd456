SELECT
    pickup_borough,
    pickup_date + to_hours(pickup_hour) AS hour_start,
    trip_count,
    (
        SELECT count(*) / 8 FROM trips AS past
        WHERE past.pickup_date BETWEEN DATE '2023-03-01' - 56 AND DATE '2023-02-28'
            AND past.pickup_borough IS NOT DISTINCT FROM hourly.pickup_borough
            AND past.pickup_hour = hourly.pickup_hour
            AND dayofweek(past.pickup_date) = dayofweek(hourly.pickup_date)
    ) AS expected_trips
FROM hourly
WHERE pickup_date >= DATE '2023-03-01' AND trip_count >= 3 AND trip_count > 2 * expected_trips
