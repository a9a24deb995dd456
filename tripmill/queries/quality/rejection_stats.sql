SELECT
    count(*) AS total_records,
    count(*) FILTER (NOT is_valid) AS rejected_records,
    rejected_records / greatest(total_records, 1) AS rejection_rate,
    rejected_records * 10 <= total_records AS passed
FROM enriched
