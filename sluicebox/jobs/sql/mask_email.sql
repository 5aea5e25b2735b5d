-- uses: judged_customers
SELECT group_size, count(DISTINCT masked_email) AS masked_addresses, count(*) AS customers
FROM (
    SELECT masked_email, count(*) OVER (PARTITION BY masked_email) AS group_size
    FROM judged_customers
    WHERE clean
)
GROUP BY group_size
