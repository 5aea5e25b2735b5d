-- uses: judged_customers
WITH RECURSIVE addresses AS (
    SELECT *
    FROM (SELECT DISTINCT id, email FROM judged_customers WHERE id IS NOT NULL AND email_valid = 'valid')
    QUALIFY count(*) OVER (PARTITION BY email) <= 10
),
links AS (SELECT a.id AS here, b.id AS there FROM addresses a JOIN addresses b USING (email)),
reachable(customer_id, other) AS (
    SELECT id, id
    FROM judged_customers
    WHERE id IS NOT NULL
    UNION
    SELECT customer_id, there
    FROM reachable
    JOIN links ON here = other
)
SELECT customer_id, min(other) AS group_id, count(DISTINCT other) AS group_size
FROM reachable
GROUP BY customer_id
