-- uses: raw=file_rows judged_orders
SELECT order_id, order_date, customer_id, product_id, quantity, status, added_values
FROM judged_orders
WHERE clean
