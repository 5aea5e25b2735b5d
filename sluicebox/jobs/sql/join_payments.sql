-- uses: sales
SELECT order_id, quantity, count(*) AS attempts, fsum(amount) AS attempted_amount, fsum(revenue) AS revenue
FROM sales
GROUP BY order_id, quantity
