-- The numeric graph without its phantoms.
SELECT * FROM numeric_visible
WHERE id IS NOT NULL OR (src IS NOT NULL AND dst IS NOT NULL)
QUALIFY kind = 'edge' OR row_key = min(row_key) OVER (PARTITION BY id)
