-- uses: judged_customers
SELECT
    reader,
    customer_id,
    CASE WHEN EXISTS (FROM access_list listed WHERE listed.email = reader) THEN email ELSE masked_email END AS email
FROM judged_customers, (VALUES ('auditor@staff.example.com'), ('analyst@staff.example.com')) AS readers(reader)
WHERE clean
