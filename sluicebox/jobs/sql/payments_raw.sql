-- uses: file_rows
SELECT
    payment_id, payment_date, amount, order_id, payment_status, payment_method, added_values, rescued_data,
    file_name
FROM file_rows
WHERE feed = 'payments'
