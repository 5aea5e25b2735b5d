-- uses: prepared_rows
SELECT
    *,
    valid AND NOT repeated AS clean,
    NOT valid OR repeated AS rejected,
    email[1] || '***@' || split_part(email, '@', -1) AS masked_email
FROM prepared_rows
WHERE feed = 'customers'
