-- uses: judged_rows
WITH sound_orders AS (
    SELECT unnest(['customers', 'products']) AS feed, unnest([customer_id, product_id]) AS id, order_id, quantity
    FROM judged_orders
    WHERE valid AND NOT repeated
),
sound_payments AS (SELECT order_id, payment_id, amount FROM judged_payments WHERE valid AND NOT repeated)
SELECT
    feed,
    id,
    count(DISTINCT order_id) AS blocked_orders,
    count(payment_id) AS blocked_payments,
    round(coalesce(fsum(amount * quantity), 0), 4) AS blocked_revenue
FROM (
    SELECT DISTINCT feed, id
    FROM judged_rows
    WHERE feed IN ('customers', 'products') AND rejected AND id IS NOT NULL
)
LEFT JOIN sound_orders USING (feed, id)
LEFT JOIN sound_payments USING (order_id)
GROUP BY feed, id
