-- uses: schedules=three_updates judged_orders
SELECT order_id, order_date, customer_id, product_id, quantity, status, update_no
FROM judged_orders
WHERE clean
