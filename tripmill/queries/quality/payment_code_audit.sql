SELECT
    vendor_id, payment_type,
    CASE WHEN payment_type IS NULL THEN 'missing'
         WHEN regexp_full_match(payment_type, '[1-6]|CRD|CSH|DIS|NOC') THEN 'declared'
         WHEN regexp_full_match(payment_type, ' *([1-6]|CRD|CSH|DIS|NOC) *', 'i')
             AND strlen(payment_type) = length(payment_type) THEN 'fixable'
         ELSE 'unknown' END AS code_status,
    count(*) AS row_count,
    row_count / sum(row_count) OVER (PARTITION BY vendor_id) AS share_of_vendor
FROM bronze
GROUP BY vendor_id, payment_type
