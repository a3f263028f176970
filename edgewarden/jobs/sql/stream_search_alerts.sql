WITH written AS (
    SELECT own.reader, change_id, kind, row_key, changed_at,
           flatten(list([lower(t) FOR t IN regexp_extract_all(e.value_text, '[\p{L}\p{N}]+')])) AS terms
    FROM (SELECT *, unnest(properties) AS e FROM changes WHERE status = 'accepted' AND op = 'put') AS c
    JOIN grants AS own ON own.visibility = coalesce(e.visibility, '')
    JOIN grants AS element ON element.visibility = c.visibility AND element.reader = own.reader
    WHERE e.name IS NOT NULL GROUP BY ALL
)
SELECT search_id, change_id, kind, row_key, changed_at
FROM searches JOIN written USING (reader) WHERE list_has_all(terms, phrase)
