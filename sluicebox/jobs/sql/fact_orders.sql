-- uses: priced_orders
SELECT order_id, order_date, customer_id, product_id, quantity, unit_price, total_amount, status
FROM priced_orders
