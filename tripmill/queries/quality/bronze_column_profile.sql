WITH texts AS (
    SELECT column_name, value, trim(value, ' ') = '' AS blank, length(value)::DOUBLE AS extent
    FROM (
        SELECT
            trip_id, vendor_id, pickup_datetime, dropoff_datetime,
            payment_type, pickup_borough, dropoff_borough, rate_code
        FROM (FROM bronze UNION ALL BY NAME SELECT NULL::VARCHAR AS trip_id)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
),
numbers AS (
    SELECT
        column_name,
        CASE WHEN isnan(value) THEN 'nan' WHEN value = 0 THEN '0' ELSE value::VARCHAR END,
        isnan(value), CASE WHEN NOT isnan(value) THEN value END
    FROM (
        SELECT COLUMNS('(count|itude|distance|amount)$')::DOUBLE
        FROM (FROM bronze UNION ALL BY NAME SELECT NULL::VARCHAR AS trip_id)
    ) UNPIVOT INCLUDE NULLS (value FOR column_name IN (*))
)
-- The row of nulls added above keeps every column listed, and is taken off again here.
SELECT
    column_name,
    count(*) - 1 AS row_count,
    count(*) - 1 - count(value) AS null_count,
    count(*) FILTER (blank) AS blank_count,
    count(DISTINCT value) AS distinct_count,
    min(extent) AS min_value,
    max(extent) AS max_value
FROM (FROM texts UNION ALL FROM numbers)
GROUP BY column_name
