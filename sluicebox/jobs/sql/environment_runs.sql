-- uses: raw=rows_of_both_shops dataset_totals
SELECT
    CASE split_part(run, ' ', 1) WHEN 'tables' THEN 'prod' WHEN 'files' THEN 'uat' ELSE 'dev' END AS environment,
    dataset,
    row_count,
    total
FROM dataset_totals
