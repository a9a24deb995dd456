SELECT
    ingested_at::DATE AS load_date,
    count(*) AS total_records,
    count(*) FILTER (NOT is_valid) AS rejected_records,
    rejected_records / total_records AS rejection_rate,
    rejected_records * 10 <= total_records AS published,
    CASE WHEN published THEN total_records - rejected_records ELSE 0 END AS silver_rows
FROM enriched
GROUP BY load_date
