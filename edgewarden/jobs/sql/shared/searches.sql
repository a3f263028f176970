-- Each saved search that has terms, with its reader.
SELECT search_id, coalesce(users.user_name, '(nobody)') AS reader,
       [lower(t) FOR t IN regexp_extract_all(query_text, '[\p{L}\p{N}]+')] AS phrase
FROM saved_searches LEFT JOIN users ON users.user_name = saved_searches.user_name
WHERE len(phrase) > 0
