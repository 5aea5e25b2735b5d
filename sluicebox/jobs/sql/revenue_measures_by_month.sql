-- uses: order_totals
SELECT
    month,
    count(*) AS order_count,
    round(fsum(total_amount), 4) AS ordered_value,
    round(fsum(collected), 4) AS collected,
    round(fsum(revenue), 4) AS published_revenue
FROM order_totals
GROUP BY month
