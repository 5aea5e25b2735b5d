-- uses: sales
SELECT
    payment_id, order_id, month, order_date, customer_id, region, masked_email, product_id, category, quantity,
    amount, payment_status, payment_method, revenue
FROM sales
