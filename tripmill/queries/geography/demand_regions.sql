WITH RECURSIVE busy AS (
    SELECT
        floor(pickup_latitude * 500)::INT AS cell_y,
        floor(pickup_longitude * 500)::INT AS cell_x,
        count(*) AS trip_count
    FROM trips
    GROUP BY cell_y, cell_x
    QUALIFY trip_count * count(*) OVER () >= 2 * sum(trip_count) OVER ()
),
touching AS (
    SELECT one.cell_y, one.cell_x, other.cell_y AS next_y, other.cell_x AS next_x
    FROM (SELECT *, cell_y + unnest([-1, 0, 1]) AS near_y FROM busy) AS one
    JOIN busy AS other ON other.cell_y = near_y AND abs(other.cell_x - one.cell_x) <= 1
),
-- The first cell of a region reaches all the others without passing a cell before itself.
reached (from_y, from_x, cell_y, cell_x) AS (
    SELECT cell_y, cell_x, cell_y, cell_x FROM touching
    GROUP BY ALL HAVING min([next_y, next_x]) = [cell_y, cell_x]
    UNION
    SELECT from_y, from_x, next_y, next_x FROM reached JOIN touching USING (cell_y, cell_x)
    WHERE [next_y, next_x] > [from_y, from_x]
),
named AS (SELECT cell_y, cell_x, min([from_y, from_x]) AS region FROM reached GROUP BY ALL)
SELECT
    cell_y, cell_x, trip_count,
    region[1] AS region_y,
    region[2] AS region_x,
    count(*) OVER (PARTITION BY region) AS region_cells,
    (sum(trip_count) OVER (PARTITION BY region))::BIGINT AS region_trips
FROM busy JOIN named USING (cell_y, cell_x)
