-- uses: file_rows
SELECT order_id, order_date, customer_id, product_id, quantity, status, added_values, rescued_data, file_name
FROM file_rows
WHERE feed = 'orders'
