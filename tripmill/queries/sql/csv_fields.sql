-- The data lines of the landing CSV files, split into fields without their enclosing quotes.
SELECT
    file_name, line_no, line_text,
    [
        regexp_replace(field, '^"(.*)"$', '\1')
        FOR field IN regexp_extract_all(',' || line_text, ',((?:[^,"]|"[^"]*"?)*)', 1)
    ] AS fields
FROM landing_csv_lines
WHERE trim(line_text, ' ') <> ''
QUALIFY line_no > min(line_no) OVER (PARTITION BY file_name)
