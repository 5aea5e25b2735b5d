-- uses: judged_rows
SELECT
    feed,
    file_name,
    count(*) AS total_rows,
    count(*) FILTER (clean) AS clean_rows,
    count(*) FILTER (repeated) AS repeated_rows,
    (total_rows - clean_rows) / total_rows AS failed_share
FROM judged_rows
GROUP BY feed, file_name
