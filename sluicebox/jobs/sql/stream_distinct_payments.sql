-- uses: schedules=three_updates prepared_rows
SELECT payment_id, payment_date, amount, order_id, payment_status, payment_method, min(update_no) AS update_no
FROM prepared_rows
WHERE feed = 'payments'
GROUP BY ALL
