-- uses: file_rows
SELECT customer_id, customer_name, email, region, signup_date, added_values, rescued_data, file_name
FROM file_rows
WHERE feed = 'customers'
