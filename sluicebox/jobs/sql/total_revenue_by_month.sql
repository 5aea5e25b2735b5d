-- uses: sales
SELECT month, fsum(revenue) AS total_revenue
FROM sales
GROUP BY month
