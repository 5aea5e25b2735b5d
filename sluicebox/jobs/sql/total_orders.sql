-- uses: priced_orders
SELECT count(*) AS total_orders
FROM priced_orders
