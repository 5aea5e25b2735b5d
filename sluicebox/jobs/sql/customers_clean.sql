-- uses: judged_customers
SELECT customer_id, customer_name, email, region, signup_date, email_valid
FROM judged_customers
WHERE clean
