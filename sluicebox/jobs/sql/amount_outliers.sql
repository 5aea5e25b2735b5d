-- uses: sales
WITH RECURSIVE passes AS (
    SELECT payment_id, category, amount, 0 AS round_no, false AS removed
    FROM sales
    WHERE amount > 0
    UNION ALL
    SELECT
        payment_id,
        category,
        amount,
        round_no + 1,
        abs(ln(amount) - avg(ln(amount)) OVER peers) > 3 * stddev_pop(ln(amount)) OVER peers + 1e-9
    FROM (SELECT * FROM passes QUALIFY round_no = 0 OR bool_or(removed) OVER (PARTITION BY category))
    WHERE NOT removed
    WINDOW peers AS (PARTITION BY category)
)
SELECT payment_id, category, amount, round_no
FROM passes
WHERE removed
