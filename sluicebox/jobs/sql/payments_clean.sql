-- uses: judged_payments
SELECT payment_id, payment_date, amount, order_id, payment_status, payment_method
FROM judged_payments
WHERE clean
