-- uses: judged_payments
SELECT payment_id, payment_date, amount, order_id, payment_status, payment_method, file_name
FROM judged_payments
WHERE lacks_order
