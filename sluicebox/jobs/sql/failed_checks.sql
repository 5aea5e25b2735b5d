-- uses: typed_rows judged_customers
WITH failures(feed, column_name, cause) AS (
    SELECT
        feed,
        'email',
        CASE
            WHEN email IS NULL THEN 'missing'
            WHEN email NOT LIKE '%@%' THEN 'no @'
            ELSE 'ends in .' || regexp_extract(email, '[^.@]*$')
        END
    FROM judged_customers
    WHERE email_valid = 'invalid'
    UNION ALL
    SELECT
        sent.feed,
        'price',
        CASE
            WHEN sent.price IS NULL THEN 'missing'
            WHEN price IS NULL THEN 'unreadable'
            WHEN price = 0 THEN 'zero'
            ELSE 'negative'
        END
    FROM typed_rows
    WHERE sent.feed = 'products' AND (price IS NULL OR price <= 0)
)
SELECT *, count(*) AS row_count
FROM failures
GROUP BY ALL
