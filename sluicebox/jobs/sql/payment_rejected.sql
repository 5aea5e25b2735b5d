-- uses: judged_payments
SELECT DISTINCT payment_id, payment_date, amount, order_id, payment_status, payment_method
FROM judged_payments
WHERE rejected
