-- The terms of every entry, once for each reader who sees it.
SELECT own.reader, kind, row_key, name, place, terms
FROM (
    SELECT *, [lower(t) FOR t IN regexp_extract_all(value_text, '[\p{L}\p{N}]+')] AS terms FROM entries
) AS e
JOIN grants AS own ON own.visibility = e.visibility
JOIN grants AS element ON element.visibility = e.element_visibility AND element.reader = own.reader
WHERE len(terms) > 0
