-- uses: judged_customers judged_products
SELECT
    o.*,
    c.id IS NULL AS lacks_customer,
    p.id IS NULL AS lacks_product,
    o.valid AND NOT o.repeated AND c.id IS NOT NULL AND p.id IS NOT NULL AS clean,
    NOT o.valid OR o.repeated OR (c.id IS NULL AND p.id IS NULL) AS rejected
FROM prepared_rows o
LEFT JOIN judged_customers c ON c.clean AND c.run = o.run AND c.id = o.customer_id AND c.update_no <= o.update_no
LEFT JOIN judged_products p ON p.clean AND p.run = o.run AND p.id = o.product_id AND p.update_no <= o.update_no
WHERE o.feed = 'orders'
