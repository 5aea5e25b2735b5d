-- Each clean payment with the columns of its order.
-- uses: priced_orders judged_payments
SELECT
    p.update_no,
    p.payment_id,
    p.payment_date,
    p.amount,
    p.payment_status,
    p.payment_method,
    p.amount * o.quantity AS revenue,
    o.* EXCLUDE (update_no)
FROM judged_payments p
JOIN priced_orders o ON o.run = p.run AND o.order_id = p.order_id
WHERE p.clean
