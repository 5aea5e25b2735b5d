-- Each raw row, kept whole in "sent", with the values that can be read from its typed columns.
-- uses: raw=feed_rows
SELECT
    raw AS sent,
    CASE
        WHEN regexp_full_match(COLUMNS('_id$'), '[ \t]*[+-]?\d+[ \t]*') THEN try_cast(COLUMNS('_id$') AS BIGINT)
    END,
    try_cast(
        regexp_extract(
            COLUMNS('^(price|quantity|amount)$'), '^[ \t]*([+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|NaN)[ \t]*$', 1
        ) AS DOUBLE
    ),
    try_cast(regexp_extract(signup_date, '^\d{4}-\d\d-\d\d$') AS DATE) AS signup_date,
    try_cast(regexp_extract(order_date, '^[ \t]*(\d{4}-\d\d?-\d\d?)([ T]|[ \t]*$)', 1) AS DATE) AS order_date,
    CASE
        WHEN regexp_full_match(
            payment_date, '[ \t]*\d{4}-\d\d?-\d\d?([ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?)?[ \t]*'
        )
            THEN try_cast(trim(payment_date, E' \t') AS TIMESTAMP)
        WHEN regexp_full_match(
            payment_date, '[ \t]*[\d-]+[ T]([01]\d|2[0-3]):\d\d:\d\d(\.\d+)?(Z|[+-][\d:]+)[ \t]*'
        )
            THEN make_timestamp(epoch_us(try_cast(trim(payment_date, E' \t') AS TIMESTAMPTZ)))
    END AS payment_date
FROM raw
