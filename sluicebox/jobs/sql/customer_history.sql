-- uses: judged_customers
WITH sightings AS (
    SELECT *, [customer_name, email, region, coalesce(signup_date::VARCHAR, '')] AS state
    FROM judged_customers
    WHERE valid
    QUALIFY 1 = row_number() OVER (
        PARTITION BY customer_id, landed_at
        ORDER BY signup_date DESC NULLS LAST, customer_name DESC, email DESC, region DESC
    )
),
changes AS (
    SELECT *
    FROM sightings
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY landed_at)
)
SELECT
    customer_id,
    customer_name,
    email,
    region,
    signup_date,
    landed_at AS valid_from,
    lead(landed_at) OVER (PARTITION BY customer_id ORDER BY landed_at) AS valid_to
FROM changes
