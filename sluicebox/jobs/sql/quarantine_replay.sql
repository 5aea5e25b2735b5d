-- uses: schedules=three_updates judged_rows
WITH candidates AS (
    SELECT *
    FROM judged_rows
    QUALIFY count(*) OVER (PARTITION BY feed, id) = 1 AND valid AND NOT clean
),
readmitted AS (
    SELECT feed, id, order_id
    FROM candidates
    WHERE feed = 'orders'
        AND customer_id IN (SELECT id FROM judged_customers WHERE clean)
        AND product_id IN (SELECT id FROM judged_products WHERE clean)
)
SELECT *
FROM readmitted
UNION ALL
SELECT feed, id, order_id
FROM candidates
WHERE feed = 'payments' AND order_id IN (SELECT id FROM judged_orders WHERE clean UNION SELECT id FROM readmitted)
