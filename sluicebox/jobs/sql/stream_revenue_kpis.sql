-- The revenue KPIs, recomputed from the rows that three updates accepted.
-- uses: schedules=three_updates gold_refresh
SELECT *
FROM gold_refresh
WHERE kpi NOT IN ('total_orders', 'total_quantity_sold', 'payment_success_rate')
