-- The elements that root sees, with their winning properties and some of those as columns.
WITH winners AS (
    SELECT kind, row_key, map(list(name), list(value_text)) AS won
    FROM root_entries WHERE wins GROUP BY ALL
)
SELECT *, coalesce(map_keys(won), []) AS names, len(names)::INT AS n_properties,
       won['type'] AS type, won['name'] AS name,
       if(won['age'] SIMILAR TO '-?[0-9]{1,9}', try_cast(won['age'] AS INT), NULL) AS age,
       if(won['quantity'] SIMILAR TO '-?[0-9]{1,9}', try_cast(won['quantity'] AS INT), NULL) AS quantity,
       if(won['price'] SIMILAR TO '-?[0-9]{1,9}(\.[0-9]{1,9})?', try_cast(won['price'] AS DOUBLE), NULL) AS price,
       if(won['weight'] SIMILAR TO '-?[0-9]{1,9}(\.[0-9]{1,9})?', try_cast(won['weight'] AS DOUBLE), NULL) AS stated
FROM elements LEFT JOIN winners USING (kind, row_key)
WHERE visibility IN (FROM root_labels)
