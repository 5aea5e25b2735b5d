-- Each clean order with the totals of its clean payments.
-- uses: sales
SELECT
    o.*,
    count(s.payment_id) AS attempts,
    count(*) FILTER (s.payment_status = 'SUCCESS') AS successes,
    coalesce(fsum(s.amount) FILTER (s.payment_status = 'SUCCESS'), 0) AS collected,
    coalesce(fsum(s.revenue), 0) AS revenue
FROM priced_orders o
LEFT JOIN sales s ON s.order_id = o.order_id
GROUP BY ALL
