-- Each prepared row once per run, which is a shop under a schedule. It is repeated if, by the end of
-- its update, another row has brought its id.
-- uses: schedules=one_update typed_rows
SELECT
    *,
    id IS NOT NULL AND count(*) OVER (PARTITION BY run, feed, id ORDER BY update_no) > 1 AS repeated,
    complete
        AND (feed <> 'customers' OR email_valid = 'valid')
        AND (feed <> 'products' OR price_valid = 'valid') AS valid
FROM (
    SELECT
        sent.shop || ' in ' || schedule AS run,
        (1 + len([cutoff FOR cutoff IN cutoffs IF sent.landed_at >= cutoff]))::INTEGER AS update_no,
        sent.feed AS feed,
        sent.file_name AS file_name,
        sent.landed_at AS landed_at,
        CASE WHEN sent.feed <> 'payments' THEN sent.added_values END AS added_values,
        CASE sent.feed
            WHEN 'customers' THEN customer_id
            WHEN 'products' THEN product_id
            WHEN 'orders' THEN order_id
            ELSE payment_id
        END AS id,
        id IS NOT NULL
            AND CASE sent.feed
                WHEN 'customers' THEN sent.customer_name IS NOT NULL
                WHEN 'products' THEN sent.product_name IS NOT NULL
                WHEN 'orders' THEN order_date IS NOT NULL AND customer_id IS NOT NULL AND product_id IS NOT NULL
                ELSE payment_date IS NOT NULL AND order_id IS NOT NULL
            END AS complete,
        customer_id,
        product_id,
        order_id,
        payment_id,
        signup_date,
        order_date,
        payment_date,
        lower(trim(sent.customer_name, ' ')) AS customer_name,
        lower(trim(sent.email, ' ')) AS email,
        CASE
            WHEN email LIKE '%@%' AND regexp_matches(email, '\.(com|in|net)$') THEN 'valid'
            ELSE 'invalid'
        END AS email_valid,
        coalesce(upper(trim(sent.region, ' ')), 'unknown') AS region,
        lower(trim(sent.product_name, ' ')) AS product_name,
        coalesce(lower(trim(sent.category, ' ')), 'unknown') AS category,
        CASE WHEN price > 0 OR isnan(price) THEN 'valid' ELSE 'invalid' END AS price_valid,
        CASE
            WHEN NOT isnan(COLUMNS('^(price|quantity|amount)$')) THEN COLUMNS('^(price|quantity|amount)$')
            ELSE 0
        END,
        CASE
            WHEN sent.status IS NULL THEN 'unknown'
            ELSE array_to_string(
                [upper(word[1]) || word[2:] FOR word IN string_split(lower(trim(sent.status, ' ')), ' ')], ' '
            )
        END AS status,
        coalesce(upper(trim(sent.payment_status, ' ')), 'unknown') AS payment_status,
        coalesce(upper(trim(sent.payment_method, ' ')), 'unknown') AS payment_method
    FROM typed_rows, schedules
)
