-- uses: judged_orders
WITH versions AS (
    SELECT id AS product_id, landed_at::DATE AS price_date, price
    FROM prepared_rows
    WHERE feed = 'products' AND valid
    QUALIFY row_number() OVER (PARTITION BY id, price_date ORDER BY landed_at DESC, price DESC) = 1
)
SELECT order_id, product_id, order_date, price_date, v.price AS unit_price, quantity * v.price AS total_amount
FROM judged_orders
JOIN versions v USING (product_id)
WHERE valid AND NOT repeated AND NOT lacks_customer
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY price_date > order_date, abs(price_date - order_date)) = 1
