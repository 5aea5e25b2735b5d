-- A column of another feed is constant within this one, so one ordering serves all four.
-- uses: prepared_rows
WITH kept AS (
    SELECT *
    FROM prepared_rows
    QUALIFY valid
        AND 1 = row_number() OVER (
            PARTITION BY feed, id
            ORDER BY
                landed_at DESC, customer_name DESC NULLS LAST, email DESC NULLS LAST, region DESC,
                signup_date DESC NULLS LAST, product_name DESC NULLS LAST, category DESC, price DESC,
                price_valid DESC, order_date DESC NULLS LAST, customer_id DESC NULLS LAST,
                product_id DESC NULLS LAST, quantity DESC, status DESC, payment_date DESC NULLS LAST, amount DESC,
                order_id DESC NULLS LAST, payment_status DESC, payment_method DESC
        )
)
SELECT
    strftime(o.order_date, '%Y-%m') AS month,
    count(DISTINCT o.id) AS order_count,
    count(y.id) AS payment_count,
    round(coalesce(fsum(y.amount * o.quantity), 0), 4) AS total_revenue
FROM kept o
JOIN kept c ON c.feed = 'customers' AND c.id = o.customer_id
JOIN kept p ON p.feed = 'products' AND p.id = o.product_id
LEFT JOIN kept y ON y.feed = 'payments' AND y.order_id = o.id
WHERE o.feed = 'orders'
GROUP BY month
