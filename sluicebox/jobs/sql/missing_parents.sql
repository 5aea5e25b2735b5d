-- uses: judged_rows
WITH wanted(relation, parent_feed, parent_id) AS (
    SELECT 'order_customer', 'customers', customer_id
    FROM judged_orders
    UNION ALL
    SELECT 'order_product', 'products', product_id
    FROM judged_orders
    UNION ALL
    SELECT 'payment_order', 'orders', order_id
    FROM judged_payments
)
SELECT
    relation,
    parent_id,
    count(*) AS child_rows,
    CASE
        WHEN EXISTS (FROM judged_rows WHERE feed = parent_feed AND id = parent_id) THEN 'not_clean'
        ELSE 'absent'
    END AS cause
FROM wanted
WHERE parent_id IS NOT NULL AND NOT EXISTS (FROM judged_rows WHERE feed = parent_feed AND id = parent_id AND clean)
GROUP BY relation, parent_feed, parent_id
