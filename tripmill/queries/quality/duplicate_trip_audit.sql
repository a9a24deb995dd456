WITH versions AS (
    SELECT trip_id, count(*) AS version_count
    FROM (SELECT DISTINCT * EXCLUDE (ingested_at, source_file) FROM bronze)
    GROUP BY trip_id
)
SELECT
    trip_id,
    count(*) AS row_count,
    version_count,
    count(DISTINCT source_file) AS file_count,
    min(ingested_at) AS first_ingested_at,
    max(ingested_at) AS last_ingested_at
FROM bronze JOIN versions USING (trip_id)
GROUP BY trip_id, version_count
HAVING count(*) > 1
