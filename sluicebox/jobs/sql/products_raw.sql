-- uses: file_rows
SELECT product_id, product_name, category, price, added_values, rescued_data, file_name
FROM file_rows
WHERE feed = 'products'
