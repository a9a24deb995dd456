-- The pickups of every borough in every hour from a week before 2023 through March 2023.
SELECT grid.*, coalesce(trip_count, 0) AS daily_trips
FROM (
    SELECT hour_start::DATE AS pickup_date, hour(hour_start)::INT AS pickup_hour, pickup_borough
    FROM (
        SELECT
            pickup_borough,
            unnest(range(TIMESTAMP '2022-12-25', TIMESTAMP '2023-04-01', INTERVAL 1 HOUR))
                AS hour_start
        FROM (SELECT DISTINCT pickup_borough FROM trips)
    )
) AS grid
LEFT JOIN hourly
    ON hourly.pickup_date = grid.pickup_date AND hourly.pickup_hour = grid.pickup_hour
    AND hourly.pickup_borough IS NOT DISTINCT FROM grid.pickup_borough
