-- A second version of an id is rejected as a repeat, so the current rows are the clean ones.
-- uses: schedules=three_updates customers_clean
SELECT *
FROM customers_clean
