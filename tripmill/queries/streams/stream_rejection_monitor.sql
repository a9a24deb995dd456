SELECT
    window_start, vendor_id,
    count(*) AS total_records,
    count(*) FILTER (NOT is_valid) AS rejected_records,
    rejected_records / total_records AS rejection_rate,
    rejected_records * 10 > total_records AS alert
FROM (SELECT *, (ingested_at::DATE - unnest([0, 1, 2]))::TIMESTAMP AS window_start FROM enriched)
GROUP BY window_start, vendor_id
