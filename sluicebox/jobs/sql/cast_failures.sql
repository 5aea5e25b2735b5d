-- uses: typed_rows
WITH cells(feed, column_name, text, is_read) AS (
    SELECT
        sent.feed,
        unnest(
            [
                ('customer_id', sent.customer_id, customer_id IS NOT NULL),
                ('product_id', sent.product_id, product_id IS NOT NULL),
                ('order_id', sent.order_id, order_id IS NOT NULL),
                ('payment_id', sent.payment_id, payment_id IS NOT NULL),
                ('price', sent.price, price IS NOT NULL),
                ('quantity', sent.quantity, quantity IS NOT NULL),
                ('amount', sent.amount, amount IS NOT NULL),
                ('signup_date', sent.signup_date, signup_date IS NOT NULL),
                ('order_date', sent.order_date, order_date IS NOT NULL),
                ('payment_date', sent.payment_date, payment_date IS NOT NULL)
            ],
            recursive := true
        )
    FROM typed_rows
),
typed_columns(feed, column_name) AS (
    SELECT 'customers', unnest(['customer_id', 'signup_date'])
    UNION ALL
    SELECT 'products', unnest(['product_id', 'price'])
    UNION ALL
    SELECT 'orders', unnest(['order_id', 'order_date', 'customer_id', 'product_id', 'quantity'])
    UNION ALL
    SELECT 'payments', unnest(['payment_id', 'payment_date', 'amount', 'order_id'])
),
counted AS (SELECT *, text IS NOT NULL AND NOT is_read AS unreadable, count(*) AS n FROM cells GROUP BY ALL)
SELECT
    feed,
    column_name,
    coalesce(sum(n), 0)::BIGINT AS total_rows,
    coalesce(sum(n) FILTER (text IS NULL), 0)::BIGINT AS null_rows,
    coalesce(sum(n) FILTER (unreadable), 0)::BIGINT AS unreadable_rows,
    first(text ORDER BY n DESC, text) FILTER (unreadable) AS top_unreadable
FROM typed_columns
LEFT JOIN counted USING (feed, column_name)
GROUP BY ALL
