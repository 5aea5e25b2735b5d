-- uses: typed_rows
SELECT
    payment_id,
    payment_date,
    amount,
    order_id,
    upper(trim(sent.payment_status, ' ')) AS payment_status,
    upper(trim(sent.payment_method, ' ')) AS payment_method,
    sent.file_name AS file_name
FROM typed_rows
WHERE sent.feed = 'payments'
