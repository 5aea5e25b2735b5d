-- uses: judged_customers
SELECT customer_id, customer_name, email, region, signup_date
FROM judged_customers
WHERE valid
QUALIFY 1 = row_number() OVER (
    PARTITION BY customer_id ORDER BY signup_date DESC NULLS LAST, customer_name DESC, email DESC, region DESC
)
