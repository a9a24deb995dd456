SELECT
    pickup_date,
    count(*) AS trip_count,
    count(*) FILTER (pickup_hour BETWEEN 6 AND 9) AS morning_rush_trips,
    count(*) FILTER (pickup_hour BETWEEN 16 AND 19) AS evening_rush_trips,
    (morning_rush_trips + evening_rush_trips) / trip_count AS rush_share
FROM trips
GROUP BY pickup_date
