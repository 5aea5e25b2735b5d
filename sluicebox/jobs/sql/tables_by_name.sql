-- uses: raw=file_rows schedules=three_updates dataset_totals
WITH placed(dataset, update_no, added_values) AS (
    SELECT feed || '_raw', 1 + len([cutoff FOR cutoff IN cutoffs IF landed_at >= cutoff]), added_values
    FROM raw, schedules
    UNION ALL
    SELECT feed || if(clean, '_clean', '_rejected'), update_no, added_values
    FROM judged_rows
    WHERE clean OR rejected
    UNION ALL
    SELECT 'customer_scd1', update_no, added_values
    FROM judged_customers
    WHERE clean
),
filled AS (
    SELECT DISTINCT dataset, update_no, unnest(regexp_extract_all(added_values, '(?:^|;)([^=;]*)=', 1)) AS name
    FROM placed
)
SELECT
    update_no,
    dataset,
    layer,
    row_count,
    total,
    (
        SELECT string_agg(DISTINCT name, ';' ORDER BY name)
        FROM filled
        WHERE filled.dataset = totals.dataset AND filled.update_no <= totals.update_no
    ) AS added_columns
FROM dataset_totals totals
WHERE run = 'files in three updates'
