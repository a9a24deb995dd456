WITH forecasts AS (
    SELECT
        pickup_borough, daily_trips,
        [
            lag(daily_trips, 1) OVER week_before,
            lag(daily_trips, 7) OVER week_before,
            avg(daily_trips) OVER week_before
        ] AS forecast
    FROM calendar
    WINDOW week_before AS (
        PARTITION BY pickup_borough, pickup_hour ORDER BY pickup_date
        ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING
    )
    QUALIFY pickup_date >= DATE '2023-01-01'
),
errors AS (
    SELECT
        pickup_borough, daily_trips,
        unnest(['previous_day', 'previous_week', 'mean_7d']) AS method,
        abs(unnest(forecast) - daily_trips) AS miss
    FROM forecasts
)
SELECT
    pickup_borough, method,
    sum(daily_trips)::BIGINT AS actual_trips,
    avg(miss) AS mae,
    sqrt(avg(miss * miss)) AS rmse,
    sum(miss) / nullif(actual_trips, 0) AS wape
FROM errors
GROUP BY pickup_borough, method
