-- uses: stream_distinct_payments
SELECT
    payment_date::DATE AS payment_day,
    payment_method,
    count(*) AS attempts,
    count(*) FILTER (payment_status = 'SUCCESS') AS successes,
    count(*) FILTER (payment_status = 'FAILED') AS failures,
    round(coalesce(fsum(amount) FILTER (payment_status = 'SUCCESS'), 0), 4) AS collected
FROM stream_distinct_payments
WHERE payment_id IS NOT NULL AND payment_date IS NOT NULL
GROUP BY ALL
