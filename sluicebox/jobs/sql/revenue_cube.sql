-- uses: sales
SELECT
    region,
    category,
    month,
    count(*) AS payment_count,
    count(DISTINCT order_id) AS order_count,
    round(fsum(revenue), 4) AS total_revenue
FROM sales
GROUP BY CUBE (region, category, month)
HAVING count(*) > 0
