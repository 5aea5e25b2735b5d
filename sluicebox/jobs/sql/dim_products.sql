-- uses: products_clean
SELECT * EXCLUDE (price_valid)
FROM products_clean
