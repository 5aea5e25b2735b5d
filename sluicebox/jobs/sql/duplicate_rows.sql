-- uses: judged_orders
SELECT order_id, order_date, customer_id, product_id, quantity, status, file_name
FROM judged_orders
WHERE repeated
