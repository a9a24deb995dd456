WITH slots AS (
    SELECT
        borough,
        time_bucket(INTERVAL 15 MINUTE, make_timestamp(epoch_us(observed_at))) AS slot,
        max(rain_mm) > 0 AS wet
    FROM rain_readings
    WHERE borough IS NOT NULL AND rain_mm >= 0 AND NOT isnan(rain_mm)
    GROUP BY borough, slot
),
demand AS (
    SELECT borough, slot, wet, count(pickup_datetime) AS pickups
    FROM slots
    LEFT JOIN trips ON pickup_borough = borough
        AND time_bucket(INTERVAL 15 MINUTE, pickup_datetime) = slot + INTERVAL 15 MINUTE
    GROUP BY ALL
)
SELECT
    borough,
    CASE WHEN hour(slot) BETWEEN 6 AND 9 THEN 'morning_rush'
         WHEN hour(slot) BETWEEN 10 AND 15 THEN 'daytime'
         WHEN hour(slot) BETWEEN 16 AND 19 THEN 'evening_rush' ELSE 'night' END AS time_of_day,
    count(*) FILTER (wet) AS wet_slots,
    count(*) FILTER (NOT wet) AS dry_slots,
    avg(pickups) FILTER (wet) AS wet_avg_trips,
    avg(pickups) FILTER (NOT wet) AS dry_avg_trips,
    wet_avg_trips / nullif(dry_avg_trips, 0) AS wet_to_dry_ratio
FROM demand
GROUP BY borough, time_of_day
