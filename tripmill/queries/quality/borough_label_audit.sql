WITH pickups AS (
    SELECT pickup_borough, floor(pickup_latitude * 100) AS y, floor(pickup_longitude * 100) AS x
    FROM trips
),
majorities AS (
    SELECT DISTINCT ON (y, x) y, x, pickup_borough AS located_in
    FROM pickups
    WHERE trim(pickup_borough, ' ') <> ''
    GROUP BY y, x, pickup_borough
    ORDER BY count(*) DESC, pickup_borough
)
SELECT
    pickup_borough, located_in,
    count(*) AS trip_count,
    trip_count / sum(trip_count) OVER (PARTITION BY pickup_borough) AS share_of_label
FROM pickups LEFT JOIN majorities USING (y, x)
GROUP BY pickup_borough, located_in
