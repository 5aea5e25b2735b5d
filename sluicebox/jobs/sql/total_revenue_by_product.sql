-- uses: sales
SELECT category, fsum(revenue) AS total_revenue
FROM sales
GROUP BY category
