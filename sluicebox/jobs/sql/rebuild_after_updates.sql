-- uses: schedules=both_schedules judged_rows
SELECT feed, id, CASE min(run) WHEN 'tables in one update' THEN 'gained' ELSE 'dropped' END AS change
FROM judged_rows
WHERE clean
GROUP BY feed, id
HAVING count(*) = 1
