-- A schedule lists the landing times at which one update ends and the next begins.
SELECT 'one update' AS schedule, []::TIMESTAMP[] AS cutoffs
