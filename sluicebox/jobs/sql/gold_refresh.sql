-- uses: total_revenue total_orders total_quantity_sold total_revenue_by_month total_revenue_by_product
-- uses: top_10_customers top_10_products payment_success_rate
SELECT 'total_revenue' AS kpi, 'all' AS item, total_revenue AS value
FROM total_revenue
UNION ALL
SELECT 'total_orders', 'all', total_orders
FROM total_orders
UNION ALL
SELECT 'total_quantity_sold', 'all', total_quantity_sold
FROM total_quantity_sold
UNION ALL
SELECT 'total_revenue_by_month', month, total_revenue
FROM total_revenue_by_month
UNION ALL
SELECT 'total_revenue_by_product', category, total_revenue
FROM total_revenue_by_product
UNION ALL
SELECT 'top_10_customers', customer_id::VARCHAR, total_revenue
FROM top_10_customers
UNION ALL
SELECT 'top_10_products', product_id::VARCHAR, total_revenue
FROM top_10_products
UNION ALL
SELECT
    'payment_success_rate',
    unnest(['total_orders', 'total_success', 'success_rate']),
    unnest([total_orders, total_success, success_rate])
FROM payment_success_rate
