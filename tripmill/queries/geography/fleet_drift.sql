WITH RECURSIVE legs AS (
    SELECT
        floor(pickup_latitude * 200)::INT AS cell_y,
        floor(pickup_longitude * 200)::INT AS cell_x,
        floor(dropoff_latitude * 200)::INT AS next_y,
        floor(dropoff_longitude * 200)::INT AS next_x,
        1 / count(*) OVER (PARTITION BY cell_y, cell_x) AS chance
    FROM trips
),
cells AS (
    SELECT cell_y, cell_x, sum(pickups) / (SELECT count(*) FROM legs) AS demand_share
    FROM (
        SELECT cell_y, cell_x, 1 AS pickups FROM legs UNION ALL SELECT next_y, next_x, 0 FROM legs
    )
    GROUP BY cell_y, cell_x
),
fleet (done, cell_y, cell_x, share) AS (
    SELECT 0, * FROM cells
    UNION ALL
    SELECT
        done + 1, coalesce(next_y, cell_y), coalesce(next_x, cell_x),
        sum(share * coalesce(chance, 1))
    FROM fleet LEFT JOIN legs USING (cell_y, cell_x)
    WHERE done < 12
    GROUP BY ALL
)
SELECT cells.*, coalesce(share, 0) AS fleet_share
FROM cells LEFT JOIN (SELECT * FROM fleet WHERE done = 12) USING (cell_y, cell_x)
