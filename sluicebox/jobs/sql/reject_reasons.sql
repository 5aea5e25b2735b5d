-- uses: judged_rows
WITH findings AS (
    SELECT
        feed,
        list_distinct(
            [
                CASE WHEN NOT complete THEN 'missing_value' END,
                CASE WHEN feed = 'customers' AND email_valid = 'invalid' THEN 'bad_email' END,
                CASE WHEN feed = 'products' AND price_valid = 'invalid' THEN 'bad_price' END,
                CASE WHEN repeated THEN 'repeated_id' END,
                CASE WHEN lacks_customer AND customer_id IS NOT NULL THEN 'no_customer' END,
                CASE WHEN lacks_product AND product_id IS NOT NULL THEN 'no_product' END,
                CASE WHEN lacks_order AND order_id IS NOT NULL THEN 'no_order' END
            ]
        ) AS reasons
    FROM judged_rows
)
SELECT feed, reason, count(*) AS failing_rows, count(*) FILTER (len(reasons) = 1) AS sole_reason_rows
FROM (SELECT *, unnest(reasons) AS reason FROM findings)
GROUP BY ALL
