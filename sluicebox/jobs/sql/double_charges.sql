-- uses: payments_clean
SELECT
    payment_id,
    lag(payment_id) OVER series AS previous_payment_id,
    order_id,
    amount,
    (epoch_us(payment_date) - epoch_us(lag(payment_date) OVER series)) / 1e6 AS gap_seconds
FROM payments_clean
WHERE payment_status = 'SUCCESS' AND amount > 0
WINDOW series AS (PARTITION BY order_id, amount ORDER BY payment_date, payment_id)
QUALIFY gap_seconds <= 600
