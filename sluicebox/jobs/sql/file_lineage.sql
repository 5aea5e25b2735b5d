-- uses: file_lines three_updates
SELECT
    feed,
    file_name,
    (1 + len([cutoff FOR cutoff IN cutoffs IF landed_at >= cutoff]))::INTEGER AS update_no,
    count(*) - 1 AS loaded_rows,
    count(*) FILTER (len(fields) <> len(header)) AS rescued_rows
FROM file_lines, three_updates
GROUP BY ALL
