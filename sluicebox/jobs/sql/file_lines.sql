-- The filled lines of the archived CSV files, split into unquoted fields, with their file's header.
SELECT
    file_path,
    line_no,
    line_text,
    fields,
    first_landed AS landed_at,
    split_part(file_path, '/', 1) AS feed,
    split_part(file_path, '/', -1) AS file_name,
    row_number() OVER in_file = 1 AS is_header,
    [lower(trim(name, ' ')) FOR name IN first_value(fields) OVER in_file] AS header
FROM (
    SELECT
        *,
        min(landed_at) OVER (PARTITION BY file_path) AS first_landed,
        [
            CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
            FOR field IN regexp_extract_all(
                line_text || ',', '("(?:[^"]|"")*"|[^,]*),', 1
            )
        ] AS fields
    FROM landing_lines
)
WHERE trim(line_text, ' ') <> ''
WINDOW in_file AS (PARTITION BY file_path ORDER BY line_no)
