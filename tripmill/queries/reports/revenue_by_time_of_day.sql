SELECT
    time_of_day, day_type,
    sum(hourly.trip_count)::BIGINT AS total_trips,
    round(sum(total_revenue)::DECIMAL(18, 6), 2)::DOUBLE AS total_revenue,
    round(avg(hourly.avg_fare)::DECIMAL(18, 9), 2)::DOUBLE AS avg_fare,
    round(avg(surge_multiplier)::DECIMAL(18, 9), 3)::DOUBLE AS avg_surge_multiplier
FROM hourly JOIN surge USING (pickup_hour)
GROUP BY time_of_day, day_type
ORDER BY list_position(['morning_rush', 'daytime', 'evening_rush', 'night'], time_of_day), day_type
