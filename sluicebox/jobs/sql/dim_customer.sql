-- uses: customers_clean
SELECT * EXCLUDE (email_valid)
FROM customers_clean
