SELECT vertex_key, sum(sent)::BIGINT AS out_degree, sum(1 - sent)::BIGINT AS in_degree
FROM (
    SELECT unnest([out_key, in_key]) AS vertex_key, unnest([1, 0]) AS sent
    FROM changed_elements WHERE kind = 'edge' AND visibility IN (FROM root_labels)
)
GROUP BY ALL
