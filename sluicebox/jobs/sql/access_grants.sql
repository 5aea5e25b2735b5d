-- uses: judged_customers
WITH readers AS (
    SELECT environment, reader, EXISTS (FROM access_list WHERE email = reader) AS listed
    FROM
        (VALUES ('prod'), ('uat')) AS environments(environment),
        (VALUES ('auditor@staff.example.com'), ('analyst@staff.example.com')) AS users(reader)
)
SELECT
    environment,
    reader,
    customer_id,
    if(listed, email, masked_email) AS email_before,
    if(if(environment = 'prod', reader = 'analyst@staff.example.com', listed), email, masked_email) AS email_after
FROM judged_customers, readers
WHERE clean
