-- Each clean order with the columns of its product and its customer.
-- Both always exist; the joins are outer only so that DuckDB does not pair products with customers first.
-- uses: judged_orders
SELECT
    o.run,
    o.update_no,
    o.order_id,
    o.order_date,
    o.customer_id,
    o.product_id,
    o.quantity,
    o.status,
    strftime(o.order_date, '%Y-%m') AS month,
    p.price AS unit_price,
    o.quantity * p.price AS total_amount,
    p.category,
    c.region,
    c.signup_date,
    c.masked_email
FROM judged_orders o
LEFT JOIN judged_products p ON p.clean AND p.run = o.run AND p.id = o.product_id
LEFT JOIN judged_customers c ON c.clean AND c.run = o.run AND c.id = o.customer_id
WHERE o.clean
