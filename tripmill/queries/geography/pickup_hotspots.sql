SELECT
    day_type, time_of_day,
    (row_number() OVER (period ORDER BY trip_count DESC, cell_y, cell_x))::INT AS position,
    cell_y, cell_x, trip_count, avg_fare,
    trip_count / sum(trip_count) OVER period AS trip_share
FROM (
    SELECT
        day_type, time_of_day,
        floor(pickup_latitude * 200)::INT AS cell_y,
        floor(pickup_longitude * 200)::INT AS cell_x,
        count(*) AS trip_count,
        favg(fare_amount) AS avg_fare
    FROM trips
    GROUP BY ALL
)
WINDOW period AS (PARTITION BY day_type, time_of_day)
QUALIFY position <= 20
