-- uses: prepared_rows
SELECT o.order_id, p.payment_id, o.quantity, p.amount, p.landed_at < o.landed_at AS payment_first
FROM prepared_rows o
JOIN prepared_rows p ON p.order_id = o.order_id
WHERE o.feed = 'orders'
    AND p.feed = 'payments'
    AND p.payment_id IS NOT NULL
    AND p.landed_at BETWEEN o.landed_at - INTERVAL 720 HOURS AND o.landed_at + INTERVAL 720 HOURS
