-- uses: payments_clean
SELECT *
FROM payments_clean
