-- uses: schedules=three_updates dataset_totals
WITH first_orders AS (SELECT quantity, total_amount FROM priced_orders WHERE update_no = 1),
later_orders AS (
    SELECT o.quantity, o.quantity * p.price
    FROM (SELECT * FROM judged_orders QUALIFY count(*) OVER (PARTITION BY id) = 1) o
    JOIN judged_customers c ON c.id = o.customer_id AND c.clean AND c.update_no = 1
    JOIN judged_products p ON p.id = o.product_id AND p.clean AND p.update_no = 1
    WHERE o.valid AND o.update_no > 1
),
accepted AS (SELECT * FROM first_orders UNION ALL SELECT * FROM later_orders),
moved(dataset, row_count, total) AS (
    SELECT 'orders_raw', count(*), NULL::DOUBLE
    FROM orders_feed
    UNION ALL
    SELECT 'orders_clean', count(*), sum(quantity)
    FROM accepted
    UNION ALL
    SELECT 'fact_orders', count(*), sum(total_amount)
    FROM accepted
    UNION ALL
    SELECT 'total_orders', 1, count(*)
    FROM accepted
)
SELECT dataset, true AS refreshed, row_count, total
FROM moved
UNION ALL
SELECT dataset, false, row_count, total
FROM dataset_totals
ANTI JOIN moved USING (dataset)
WHERE run = 'tables in three updates' AND update_no = 1
