-- uses: payments_clean
SELECT
    count(*) AS total_orders,
    sum((payment_status = 'Success')::INTEGER)::BIGINT AS total_success,
    ((200 * total_success + total_orders) // nullif(2 * total_orders, 0)) / 100 AS success_rate
FROM payments_clean
