WITH categories AS (
    SELECT
        distance_category,
        count(*) AS trip_count,
        fsum(total_amount) / fsum(trip_duration_minutes) AS revenue_per_minute
    FROM trips
    WHERE total_amount IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    revenue_per_minute / (
        SELECT nullif(revenue_per_minute, 0) FROM categories WHERE distance_category = 'short'
    ) AS ratio_to_short
FROM categories
