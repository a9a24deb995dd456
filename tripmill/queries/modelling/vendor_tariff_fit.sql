WITH timed AS (
    SELECT vendor_id, trip_distance AS miles, trip_duration_minutes AS minutes, fare_amount AS fare
    FROM trips
    WHERE vendor_id IS NOT NULL AND trip_duration_minutes BETWEEN 1 AND 240
),
-- A price is the slope of the fare on what the other measure leaves unexplained.
separated AS (
    SELECT
        *,
        miles - regr_slope(miles, minutes) OVER vendor * minutes AS own_miles,
        minutes - regr_slope(minutes, miles) OVER vendor * miles AS own_minutes
    FROM timed
    WINDOW vendor AS (PARTITION BY vendor_id)
    QUALIFY count(*) OVER vendor >= 20 AND corr(miles, minutes) OVER vendor ** 2 <= 0.9999
        AND count(DISTINCT miles) OVER vendor > 1 AND count(DISTINCT minutes) OVER vendor > 1
),
prices AS (
    SELECT
        vendor_id,
        regr_slope(fare, own_miles) AS per_mile,
        regr_slope(fare, own_minutes) AS per_minute
    FROM separated
    GROUP BY vendor_id
)
SELECT
    vendor_id,
    count(*) AS trip_count,
    avg(fare - per_mile * miles - per_minute * minutes) AS base_fare,
    per_mile, per_minute,
    stddev_pop(fare - per_mile * miles - per_minute * minutes) AS rmse
FROM timed LEFT JOIN prices USING (vendor_id)
GROUP BY vendor_id, per_mile, per_minute
