SELECT
    floor(pickup_latitude * 100)::INT AS pickup_y,
    floor(pickup_longitude * 100)::INT AS pickup_x,
    floor(dropoff_latitude * 100)::INT AS dropoff_y,
    floor(dropoff_longitude * 100)::INT AS dropoff_x,
    count(*) AS estimated_trips
FROM trips
GROUP BY ALL
HAVING count(*) * 1000 >= (SELECT count(*) FROM trips)
