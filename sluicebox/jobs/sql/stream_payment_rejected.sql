-- uses: schedules=three_updates judged_payments
SELECT payment_id, payment_date, amount, order_id, payment_status, payment_method, min(update_no) AS update_no
FROM judged_payments
WHERE rejected
GROUP BY ALL
