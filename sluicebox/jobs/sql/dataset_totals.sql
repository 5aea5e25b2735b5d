-- The row count and control total of all 26 datasets, per run and after each of its updates.
-- uses: judged_rows sales
WITH states AS (
    SELECT shop || ' in ' || schedule AS run, unnest(generate_series(1, len(cutoffs) + 1))::INTEGER AS state
    FROM schedules, (VALUES ('tables'), ('files'), ('nothing')) AS shops(shop)
),
landed AS (SELECT * FROM judged_rows JOIN states USING (run) WHERE update_no <= state),
facts AS (SELECT * FROM priced_orders JOIN states USING (run) WHERE update_no <= state),
paid AS (SELECT * FROM sales JOIN states USING (run) WHERE update_no <= state),
stored(run, state, dataset, value) AS (
    SELECT run, state, feed || '_raw', NULL::DOUBLE
    FROM landed
    UNION ALL
    SELECT run, state, unnest(['customers_clean', 'customer_scd1', 'dim_customer', 'masked_customers']), NULL
    FROM landed
    WHERE feed = 'customers' AND clean
    UNION ALL
    SELECT run, state, unnest(['products_clean', 'dim_products']), price
    FROM landed
    WHERE feed = 'products' AND clean
    UNION ALL
    SELECT run, state, 'orders_clean', quantity
    FROM facts
    UNION ALL
    SELECT run, state, 'fact_orders', total_amount
    FROM facts
    UNION ALL
    SELECT run, state, unnest(['payments_clean', 'dim_payments']), amount
    FROM paid
    UNION ALL
    SELECT
        run,
        state,
        replace(feed, 'payments', 'payment') || '_rejected',
        CASE feed WHEN 'products' THEN price WHEN 'orders' THEN quantity WHEN 'payments' THEN amount END
    FROM (
        SELECT DISTINCT
            * EXCLUDE (update_no, file_name, landed_at, repeated, lacks_customer, lacks_product, lacks_order)
        FROM landed
        WHERE rejected
    )
    UNION ALL
    SELECT run, state, 'total_revenue', sum(revenue)
    FROM states
    LEFT JOIN paid USING (run, state)
    GROUP BY ALL
    UNION ALL
    SELECT run, state, 'total_orders', count(order_id)
    FROM states
    LEFT JOIN facts USING (run, state)
    GROUP BY ALL
    UNION ALL
    SELECT run, state, 'total_quantity_sold', sum(quantity)
    FROM states
    LEFT JOIN facts USING (run, state)
    GROUP BY ALL
    UNION ALL
    SELECT run, state, 'payment_success_rate', round(avg((payment_status = 'Success')::INTEGER), 2)
    FROM states
    LEFT JOIN paid USING (run, state)
    GROUP BY ALL
    UNION ALL
    SELECT run, state, 'total_revenue_by_month', sum(revenue)
    FROM paid
    GROUP BY run, state, month
    UNION ALL
    SELECT run, state, 'total_revenue_by_product', sum(revenue)
    FROM paid
    GROUP BY run, state, category
    UNION ALL
    SELECT run, state, 'top_10_customers', sum(revenue)
    FROM paid
    GROUP BY run, state, customer_id
    QUALIFY row_number() OVER (PARTITION BY run, state ORDER BY sum(revenue) DESC) <= 10
    UNION ALL
    SELECT run, state, 'top_10_products', sum(revenue)
    FROM paid
    GROUP BY run, state, product_id
    QUALIFY row_number() OVER (PARTITION BY run, state ORDER BY sum(revenue) DESC) <= 10
),
datasets(layer, dataset) AS (
    SELECT 'bronze', unnest(['customers_raw', 'products_raw', 'orders_raw', 'payments_raw'])
    UNION ALL
    SELECT
        'silver',
        unnest(
            [
                'customers_clean', 'customers_rejected', 'products_clean', 'products_rejected', 'orders_clean',
                'orders_rejected', 'payments_clean', 'payment_rejected', 'customer_scd1'
            ]
        )
    UNION ALL
    SELECT
        'gold',
        unnest(
            [
                'dim_customer', 'dim_products', 'dim_payments', 'fact_orders', 'masked_customers', 'total_revenue',
                'total_orders', 'total_quantity_sold', 'total_revenue_by_month', 'total_revenue_by_product',
                'top_10_customers', 'top_10_products', 'payment_success_rate'
            ]
        )
)
SELECT run, state AS update_no, dataset, layer, count(stored.dataset) AS row_count, sum(value) AS total
FROM (SELECT * FROM states, datasets)
LEFT JOIN stored USING (run, state, dataset)
GROUP BY ALL
