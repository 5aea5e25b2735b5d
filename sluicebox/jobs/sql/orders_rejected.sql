-- uses: judged_orders
SELECT DISTINCT order_id, order_date, customer_id, product_id, quantity, status
FROM judged_orders
WHERE rejected
