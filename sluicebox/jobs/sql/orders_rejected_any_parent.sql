-- uses: judged_orders
SELECT DISTINCT
    order_id,
    order_date,
    customer_id,
    product_id,
    quantity,
    status,
    NOT complete AS is_incomplete,
    repeated AS is_repeated,
    lacks_customer,
    lacks_product
FROM judged_orders
WHERE NOT clean
