-- uses: feed_rows file_rows
SELECT *
FROM feed_rows
UNION ALL BY NAME
SELECT *
FROM file_rows
