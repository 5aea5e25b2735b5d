SELECT 'three updates' AS schedule, [TIMESTAMP '2025-01-01', TIMESTAMP '2025-04-01'] AS cutoffs
