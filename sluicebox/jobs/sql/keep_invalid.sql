-- uses: judged_customers
SELECT customer_id, customer_name, email, region, signup_date, email_valid, file_name
FROM judged_customers
WHERE NOT valid
