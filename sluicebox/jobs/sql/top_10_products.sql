-- uses: sales
SELECT product_id, fsum(revenue) AS total_revenue
FROM sales
GROUP BY product_id
ORDER BY round(total_revenue, 4) DESC, product_id
LIMIT 10
