SELECT
    distance_category, time_of_day, trip_count,
    round((sorted[(trip_count * 25 + 99) // 100])::DECIMAL(18, 9), 1)::DOUBLE AS p25_minutes,
    round((sorted[(trip_count * 50 + 99) // 100])::DECIMAL(18, 9), 1)::DOUBLE AS median_minutes,
    round((sorted[(trip_count * 75 + 99) // 100])::DECIMAL(18, 9), 1)::DOUBLE AS p75_minutes,
    round((sorted[(trip_count * 95 + 99) // 100])::DECIMAL(18, 9), 1)::DOUBLE AS p95_minutes,
    round(list_avg(sorted)::DECIMAL(18, 9), 1)::DOUBLE AS avg_minutes
FROM (
    SELECT
        distance_category, time_of_day,
        count(*) AS trip_count,
        list_sort(list(trip_duration_minutes)) AS sorted
    FROM trips
    WHERE pickup_date >= DATE '2023-03-25' AND trip_duration_minutes BETWEEN 1 AND 240
    GROUP BY ALL
)
ORDER BY distance_category, time_of_day
