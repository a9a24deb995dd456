SELECT
    file_name, arrived_at, data_lines,
    first_value(file_name) OVER copies AS original_file_name,
    first_value(arrived_at) OVER copies AS original_arrived_at
FROM (
    SELECT
        file_name,
        make_timestamp(epoch_us(min(arrived_at))) AS arrived_at,
        count(*) FILTER (trim(line_text, ' ') <> '') - 1 AS data_lines,
        list((line_no, line_text) ORDER BY line_no) AS content
    FROM landing_csv_lines
    GROUP BY file_name
)
WHERE data_lines > 0
WINDOW copies AS (PARTITION BY content ORDER BY arrived_at, file_name)
QUALIFY file_name <> original_file_name
