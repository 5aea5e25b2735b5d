-- uses: sales
SELECT customer_id, fsum(revenue) AS total_revenue
FROM sales
GROUP BY customer_id
ORDER BY round(total_revenue, 4) DESC, customer_id
LIMIT 10
