-- uses: order_totals
WITH buyers AS (
    SELECT
        customer_id,
        count(*) AS orders,
        min(order_date) AS first_order_date,
        max(order_date) AS last_order_date,
        fsum(revenue) AS revenue,
        first(category ORDER BY in_category DESC, category) AS top_category
    FROM (SELECT *, count(*) OVER (PARTITION BY customer_id, category) AS in_category FROM order_totals)
    GROUP BY customer_id
)
SELECT
    customer_id,
    region,
    masked_email,
    coalesce(orders, 0) AS order_count,
    first_order_date,
    last_order_date,
    round(coalesce(revenue, 0), 4) AS total_revenue,
    top_category
FROM judged_customers
LEFT JOIN buyers USING (customer_id)
WHERE clean
