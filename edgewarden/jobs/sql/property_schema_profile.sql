SELECT kind, name, value_type, count(*) AS n_entries, count(DISTINCT row_key) AS n_elements,
       count(DISTINCT row_key) FILTER (WHERE repeats > 1) AS n_multi,
       count(*) - count(value_text) AS n_null, count(number) AS n_numeric,
       min(number) AS min_value, max(number) AS max_value, max(length(value_text))::INT AS max_length
FROM (
    SELECT *, count(*) OVER (PARTITION BY kind, row_key, name, value_type) AS repeats,
           if(value_text SIMILAR TO '-?[0-9]{1,9}(\.[0-9]{1,9})?', try_cast(value_text AS DOUBLE), NULL) AS number
    FROM entries
)
GROUP BY ALL
