-- uses: masked_on_read customers_clean
SELECT customer_id, customer_name, region, signup_date, seen.email
FROM customers_clean
JOIN masked_on_read seen USING (customer_id)
WHERE reader = 'analyst@staff.example.com'
