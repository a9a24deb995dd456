-- The sketch is exact for groups of a few thousand trips; larger ones may be some ranks off.
SELECT
    vendor_id, distance_category, trip_count,
    sorted[(trip_count * 5 + 99) // 100] AS p05,
    sorted[(trip_count * 50 + 99) // 100] AS p50,
    sorted[(trip_count * 95 + 99) // 100] AS p95
FROM (
    SELECT
        vendor_id, distance_category,
        count(*) AS trip_count,
        list_sort(list(fare_per_mile)) AS sorted
    FROM trips
    GROUP BY ALL
)
