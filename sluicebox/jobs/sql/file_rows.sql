-- The data lines of the archived CSV files, in the shape of feed_rows.
-- uses: file_lines
SELECT
    'files' AS shop,
    feed,
    file_name,
    landed_at,
    CASE WHEN len(fields) <> len(header) THEN line_text END AS rescued_data,
    nullif(
        array_to_string(
            [name || '=' || cells[name] FOR name IN list_sort(header) IF NOT list_contains(declared, name)], ';'
        ),
        ''
    ) AS added_values,
    cells['customer_id'] AS customer_id,
    cells['customer_name'] AS customer_name,
    cells['email'] AS email,
    cells['region'] AS region,
    cells['signup_date'] AS signup_date,
    cells['product_id'] AS product_id,
    cells['product_name'] AS product_name,
    cells['category'] AS category,
    cells['price'] AS price,
    cells['order_id'] AS order_id,
    cells['order_date'] AS order_date,
    cells['quantity'] AS quantity,
    cells['status'] AS status,
    cells['payment_id'] AS payment_id,
    cells['payment_date'] AS payment_date,
    cells['amount'] AS amount,
    cells['payment_status'] AS payment_status,
    cells['payment_method'] AS payment_method
FROM (
    SELECT *, map(header, [nullif(field, '') FOR field IN list_resize(fields, len(header))]) AS cells
    FROM file_lines
    WHERE NOT is_header
)
JOIN (
    VALUES
        ('customers', ['customer_id', 'customer_name', 'email', 'region', 'signup_date']),
        ('products', ['product_id', 'product_name', 'category', 'price']),
        ('orders', ['order_id', 'order_date', 'customer_id', 'product_id', 'quantity', 'status']),
        ('payments', ['payment_id', 'payment_date', 'amount', 'order_id', 'payment_status', 'payment_method'])
) AS layouts(feed, declared) USING (feed)
