-- uses: schedules=three_updates sales
SELECT
    month,
    count(*) AS payment_count,
    fsum(revenue) AS total_revenue,
    min(update_no) AS first_update,
    max(update_no) AS last_update
FROM sales
GROUP BY month
