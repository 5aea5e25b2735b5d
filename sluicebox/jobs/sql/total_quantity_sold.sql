-- uses: priced_orders
SELECT fsum(quantity) AS total_quantity_sold
FROM priced_orders
