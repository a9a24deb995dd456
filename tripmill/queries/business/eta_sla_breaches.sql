WITH timed AS (SELECT * FROM trips WHERE trip_duration_minutes BETWEEN 1 AND 240),
limits AS (
    SELECT
        distance_category, time_of_day,
        list_sort(list(trip_duration_minutes))[(count(*) * 95 + 99) // 100] AS allowed
    FROM timed
    WHERE pickup_date < DATE '2023-03-25'
    GROUP BY distance_category, time_of_day
)
SELECT
    vendor_id,
    count(*) AS trip_count,
    count(*) FILTER (trip_duration_minutes > allowed) AS breach_count,
    breach_count / trip_count AS breach_rate,
    sum(greatest(trip_duration_minutes - allowed, 0)) AS excess_minutes
FROM timed JOIN limits USING (distance_category, time_of_day)
WHERE pickup_date >= DATE '2023-03-25'
GROUP BY vendor_id
