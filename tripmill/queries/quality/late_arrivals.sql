SELECT
    load_date,
    count(*) AS trip_count,
    count(*) FILTER (load_date - pickup_date < 0) AS future_trips,
    count(*) FILTER (load_date - pickup_date IN (0, 1)) AS on_time_trips,
    count(*) FILTER (load_date - pickup_date BETWEEN 2 AND 7) AS late_trips,
    count(*) FILTER (load_date - pickup_date > 7) AS very_late_trips,
    count(DISTINCT pickup_date) AS dates_touched,
    min(pickup_date) AS oldest_pickup_date
FROM (SELECT ingested_at::DATE AS load_date, pickup_date FROM trips)
GROUP BY load_date
