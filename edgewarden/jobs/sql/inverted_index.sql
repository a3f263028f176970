SELECT term, kind, row_key, count(*) AS tf, count(*) OVER (PARTITION BY term) AS df
FROM (SELECT kind, row_key, lower(unnest(regexp_extract_all(value_text, '[\p{L}\p{N}]+'))) AS term FROM root_entries)
GROUP BY term, kind, row_key
