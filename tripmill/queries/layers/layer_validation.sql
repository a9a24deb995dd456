SELECT
    count(*) AS bronze_count,
    count(*) FILTER (is_valid) AS silver_count,
    CASE WHEN bronze_count = 0 THEN 0 ELSE silver_count / bronze_count END AS silver_ratio,
    CASE WHEN silver_count = 0 THEN 'silver_empty'
         WHEN silver_count * 10 < bronze_count * 9 THEN 'ratio_too_low' ELSE 'ok' END AS status
FROM enriched
