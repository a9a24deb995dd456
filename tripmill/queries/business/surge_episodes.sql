WITH baselines AS (
    SELECT pickup_borough AS borough, round(avg(fare_amount)::DECIMAL(18, 9), 2)::DOUBLE AS baseline
    FROM trips
    WHERE time_of_day NOT LIKE '%rush'
    GROUP BY ALL
),
surging AS (
    SELECT
        pickup_borough, trip_count,
        pickup_date + to_hours(pickup_hour) AS hour_start,
        round((least(avg_fare / baseline, 3))::DECIMAL(18, 9), 2)::DOUBLE AS multiplier
    FROM hourly JOIN baselines ON pickup_borough IS NOT DISTINCT FROM borough
    WHERE baseline > 0 AND multiplier >= 1.25
),
marked AS (
    SELECT *, hour_start - INTERVAL 1 HOUR IS DISTINCT FROM lag(hour_start) OVER in_order AS opens
    FROM surging
    WINDOW in_order AS (PARTITION BY pickup_borough ORDER BY hour_start)
)
SELECT
    pickup_borough, started_at,
    count(*)::INT AS hour_count,
    sum(trip_count)::BIGINT AS trip_count,
    max(multiplier) AS peak_multiplier
FROM (
    SELECT *, max(hour_start) FILTER (opens) OVER in_order AS started_at
    FROM marked
    WINDOW in_order AS (PARTITION BY pickup_borough ORDER BY hour_start)
)
GROUP BY pickup_borough, started_at
