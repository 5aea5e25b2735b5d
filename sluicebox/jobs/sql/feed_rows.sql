-- The rows of the four feed tables as one table; a column is null outside its own feed.
SELECT 'tables' AS shop, NULL::VARCHAR AS added_values, *
FROM (
    SELECT 'customers' AS feed, *
    FROM customers_feed
    UNION ALL BY NAME
    SELECT 'products' AS feed, *
    FROM products_feed
    UNION ALL BY NAME
    SELECT 'orders' AS feed, *
    FROM orders_feed
    UNION ALL BY NAME
    SELECT 'payments' AS feed, *
    FROM payments_feed
)
