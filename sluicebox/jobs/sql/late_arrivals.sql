-- uses: prepared_rows
SELECT
    feed,
    (landed_at::DATE - coalesce(order_date, payment_date::DATE))::INTEGER AS delay_days,
    count(*) AS row_count,
    sum(count(*)) OVER (
        PARTITION BY feed ORDER BY delay_days
    ) / sum(count(*)) OVER (PARTITION BY feed) AS cumulative_share
FROM prepared_rows
WHERE delay_days IS NOT NULL
GROUP BY feed, delay_days
