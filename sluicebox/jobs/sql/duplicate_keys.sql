-- uses: prepared_rows
WITH versions AS (
    SELECT feed, id, count(*) AS versions
    FROM (SELECT DISTINCT * EXCLUDE (file_name, landed_at) FROM prepared_rows WHERE repeated)
    GROUP BY ALL
)
SELECT feed, id, count(*) AS copies, versions, count(DISTINCT file_name) AS file_count
FROM prepared_rows
JOIN versions USING (feed, id)
GROUP BY ALL
