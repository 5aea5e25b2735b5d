-- uses: file_lines
WITH cells AS (
    SELECT
        feed,
        file_path,
        landed_at,
        is_header,
        unnest(header) AS column_name,
        unnest(list_resize(fields, len(header))) AS value
    FROM file_lines
),
feeds AS (
    SELECT feed, count(*) AS files, first(file_path ORDER BY landed_at, file_path) AS opening_file
    FROM file_lines
    WHERE is_header
    GROUP BY feed
)
SELECT
    feed,
    column_name,
    first(file_path ORDER BY landed_at, file_path) AS first_file,
    first_file <> opening_file AS is_added,
    count(DISTINCT file_path) AS files_with,
    files - files_with AS files_without,
    count(*) FILTER (NOT is_header AND value <> '') AS filled_rows
FROM cells
JOIN feeds USING (feed)
GROUP BY feed, column_name, files, opening_file
