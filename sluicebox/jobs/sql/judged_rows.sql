-- uses: judged_payments
SELECT *
FROM judged_customers
UNION ALL BY NAME
SELECT *
FROM judged_products
UNION ALL BY NAME
SELECT *
FROM judged_orders
UNION ALL BY NAME
SELECT *
FROM judged_payments
