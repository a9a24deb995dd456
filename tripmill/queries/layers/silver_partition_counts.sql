SELECT pickup_year, pickup_month, count(*) AS row_count FROM trips GROUP BY ALL
