-- uses: typed_rows
WITH cleaned(feed, column_name, casing, has_default) AS (
    VALUES
        ('customers', 'customer_name', 'lower', false),
        ('customers', 'email', 'lower', false),
        ('customers', 'region', 'upper', true),
        ('products', 'product_name', 'lower', false),
        ('products', 'category', 'lower', true),
        ('products', 'price', NULL, true),
        ('orders', 'quantity', NULL, true),
        ('orders', 'status', 'title', true),
        ('payments', 'amount', NULL, true),
        ('payments', 'payment_status', 'upper', true),
        ('payments', 'payment_method', 'upper', true)
),
cells AS (
    SELECT feed, column_name, text, trim(text, ' ') AS bare
    FROM (
        SELECT
            sent.* EXCLUDE (price, quantity, amount),
            nullif(COLUMNS('^(price|quantity|amount)$'), 'NaN')::VARCHAR
        FROM typed_rows
    )
    UNPIVOT INCLUDE NULLS (
        text FOR column_name IN (
            customer_name, email, region, product_name, category, price, quantity, status, amount, payment_status,
            payment_method
        )
    )
)
SELECT
    feed,
    column_name,
    count(casing) FILTER (bare <> text) AS trimmed_rows,
    count(casing) FILTER (
        bare <> CASE casing WHEN 'lower' THEN lower(bare) WHEN 'upper' THEN upper(bare) ELSE array_to_string(
            [upper(word[1]) || word[2:] FOR word IN string_split(lower(bare), ' ')], ' '
        ) END
    ) AS recased_rows,
    count(casing) FILTER (bare = '') AS blank_rows,
    count(casing) FILTER (trim(bare, chr(9) || chr(160)) <> bare) AS padded_rows,
    count(cells.feed) FILTER (has_default AND text IS NULL) AS filled_rows
FROM cleaned
LEFT JOIN cells USING (feed, column_name)
GROUP BY ALL
