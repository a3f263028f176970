-- Who sees which label.
SELECT reader, visibility FROM verdicts WHERE without = '' AND verdict = 'T'
