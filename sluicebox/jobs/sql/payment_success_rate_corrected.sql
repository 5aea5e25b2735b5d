-- uses: payments_clean
SELECT
    coalesce(p.payment_method, 'all') AS payment_method,
    count(*) AS payments,
    count(*) FILTER (payment_status = 'SUCCESS') AS successes,
    ((200 * successes + payments) // nullif(2 * payments, 0)) / 100 AS success_rate
FROM payments_clean p
GROUP BY ROLLUP (p.payment_method)
