-- The labels that are not malformed.
SELECT visibility FROM verdicts WHERE reader = '(nobody)' AND verdict IN ('T', 'F')
