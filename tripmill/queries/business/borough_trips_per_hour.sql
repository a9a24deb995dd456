SELECT
    pickup_borough, trip_count,
    trip_count / (SELECT count(DISTINCT (pickup_date, pickup_hour)) FROM trips) AS trips_per_hour,
    (row_number() OVER ranking)::INT AS position,
    trip_count / lead(trip_count) OVER ranking AS ratio_to_next
FROM (SELECT pickup_borough, count(*) AS trip_count FROM trips GROUP BY ALL)
WINDOW ranking AS (ORDER BY trip_count DESC, pickup_borough NULLS LAST)
