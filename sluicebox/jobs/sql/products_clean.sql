-- uses: judged_products
SELECT product_id, product_name, category, price, price_valid
FROM judged_products
WHERE clean
