-- uses: dataset_totals
WITH feeds AS (SELECT unnest(['customers', 'products', 'orders', 'payments']) AS feed)
SELECT
    feed,
    count(judged_rows.run) AS raw_rows,
    count(*) FILTER (clean) AS clean_rows,
    row_count AS rejected_rows,
    count(*) FILTER (rejected) - row_count AS collapsed_rows,
    count(*) FILTER (NOT clean AND NOT rejected) AS lost_rows
FROM feeds
JOIN dataset_totals t
    ON t.run = 'tables in one update'
    AND dataset = replace(feed, 'payments', 'payment') || '_rejected'
LEFT JOIN judged_rows USING (feed)
GROUP BY feed, row_count
