-- Rows are judged before the erasure, so it changes only which of their values are left.
-- uses: typed_rows customers_clean customers_rejected
WITH active AS (
    SELECT DISTINCT customer_id, true AS is_active
    FROM typed_rows
    WHERE sent.feed IN ('customers', 'orders') AND sent.landed_at >= TIMESTAMP '2024-07-01'
), stored_rows AS (
    SELECT 'customers_raw' AS dataset, customer_id, sent.customer_name AS customer_name, sent.email AS email
    FROM typed_rows
    WHERE sent.feed = 'customers'
    UNION ALL
    SELECT 'customers_rejected', customer_id, customer_name, email
    FROM customers_rejected
    UNION ALL
    SELECT
        unnest(['customers_clean', 'customer_scd1', 'dim_customer', 'masked_customers']),
        customer_id, customer_name, email
    FROM customers_clean
)
SELECT
    dataset,
    customer_id,
    count(*) AS row_count,
    count(customer_name) FILTER (is_active OR customer_id IS NULL) AS name_rows,
    count(email) FILTER (is_active OR customer_id IS NULL) AS email_rows
FROM stored_rows LEFT JOIN active USING (customer_id)
GROUP BY dataset, customer_id
