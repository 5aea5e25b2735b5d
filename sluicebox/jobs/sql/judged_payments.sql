-- uses: judged_orders
SELECT
    p.*,
    o.id IS NULL AS lacks_order,
    p.valid AND NOT p.repeated AND o.id IS NOT NULL AS clean,
    NOT p.valid OR p.repeated OR o.id IS NULL AS rejected
FROM prepared_rows p
LEFT JOIN judged_orders o ON o.clean AND o.run = p.run AND o.id = p.order_id AND o.update_no <= p.update_no
WHERE p.feed = 'payments'
