SELECT
    borough, hour_start,
    count(*) FILTER (step < 0) AS pickups,
    count(*) FILTER (step > 0) AS dropoffs,
    sum(step)::BIGINT AS net_inflow,
    (sum(net_inflow) OVER (PARTITION BY borough, hour_start::DATE ORDER BY hour_start))::BIGINT
        AS running_net_inflow
FROM (
    SELECT pickup_borough AS borough, date_trunc('hour', pickup_datetime) AS hour_start, -1 AS step
    FROM trips
    UNION ALL
    SELECT dropoff_borough, date_trunc('hour', dropoff_datetime), 1 FROM trips
)
GROUP BY borough, hour_start
