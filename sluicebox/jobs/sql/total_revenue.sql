-- uses: sales
SELECT fsum(revenue) AS total_revenue
FROM sales
