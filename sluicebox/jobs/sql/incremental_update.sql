-- uses: schedules=three_updates dataset_totals
SELECT update_no, dataset, row_count, total
FROM dataset_totals
WHERE run = 'tables in three updates'
