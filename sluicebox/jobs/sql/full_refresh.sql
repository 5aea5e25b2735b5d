-- uses: raw=file_rows dataset_totals
SELECT dataset, layer, row_count, total
FROM dataset_totals
WHERE run = 'files in one update'
