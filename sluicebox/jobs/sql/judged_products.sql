-- uses: prepared_rows
SELECT *, valid AND NOT repeated AS clean, NOT valid OR repeated AS rejected
FROM prepared_rows
WHERE feed = 'products'
