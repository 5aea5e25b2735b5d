-- The totals of a run that is never stopped.
-- uses: raw=file_rows schedules=three_updates dataset_totals
SELECT stage, dataset, row_count, total
FROM dataset_totals
JOIN (VALUES (2, 'restarted'), (3, 'final'), (3, 'idle')) AS stages(update_no, stage) USING (update_no)
WHERE run = 'files in three updates'
