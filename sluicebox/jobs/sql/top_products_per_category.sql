-- uses: sales
SELECT
    category,
    (row_number() OVER (PARTITION BY category ORDER BY total_revenue DESC, product_id))::INTEGER AS revenue_rank,
    product_id,
    total_revenue,
    total_revenue / nullif(round(sum(total_revenue) OVER (PARTITION BY category), 4), 0) AS category_share
FROM (SELECT category, product_id, round(fsum(revenue), 4) AS total_revenue FROM sales GROUP BY ALL)
QUALIFY revenue_rank <= 10
