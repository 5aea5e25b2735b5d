-- uses: one_update three_updates
SELECT *
FROM one_update
UNION ALL
SELECT *
FROM three_updates
