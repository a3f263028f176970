-- The entries that root sees; the last of each name wins.
SELECT *, place = max(place) OVER (PARTITION BY kind, row_key, name) AS wins
FROM entries
WHERE visibility IN (FROM root_labels) AND element_visibility IN (FROM root_labels)
