-- uses: priced_orders
WITH cohorts AS (
    SELECT strftime(signup_date, '%Y-%m') AS cohort, count(*) AS cohort_size
    FROM judged_customers
    WHERE clean
    GROUP BY ALL
)
SELECT
    cohort,
    date_diff('month', signup_date, order_date)::INTEGER AS months_since,
    cohort_size,
    count(DISTINCT customer_id) AS buyers,
    count(*) AS order_count,
    buyers / cohort_size AS retention
FROM priced_orders
JOIN cohorts ON cohort = strftime(signup_date, '%Y-%m')
WHERE months_since >= 0
GROUP BY cohort, months_since, cohort_size
