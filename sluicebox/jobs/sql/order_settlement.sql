-- uses: order_totals
SELECT
    order_id,
    total_amount,
    attempts,
    round(collected, 4) AS paid_amount,
    round(total_amount - collected, 4) AS balance,
    CASE
        WHEN abs(balance) < 0.01 THEN 'settled'
        WHEN successes = 0 THEN 'unpaid'
        WHEN balance > 0 THEN 'underpaid'
        ELSE 'overpaid'
    END AS settlement
FROM order_totals
