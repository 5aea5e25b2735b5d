-- uses: prepared_rows
SELECT order_id, order_date, customer_id, product_id, quantity, status, landed_at
FROM prepared_rows
WHERE feed = 'orders' AND order_id IS NOT NULL
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id
    ORDER BY
        landed_at DESC, order_date DESC NULLS LAST, customer_id DESC NULLS LAST, product_id DESC NULLS LAST,
        quantity DESC, status DESC
)
