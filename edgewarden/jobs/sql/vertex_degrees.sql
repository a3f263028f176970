WITH ties AS (
    SELECT id, other, sum(sent) AS sent, sum(1 - sent) AS got
    FROM (SELECT unnest([src, dst]) AS id, unnest([dst, src]) AS other, unnest([1, 0]) AS sent FROM root_edges)
    GROUP BY ALL
)
SELECT id, coalesce(sum(sent), 0)::BIGINT AS out_degree, coalesce(sum(got), 0)::BIGINT AS in_degree,
       count(*) FILTER (WHERE other != id) AS n_neighbors,
       count(*) FILTER (WHERE other != id AND sent > 0 AND got > 0) AS n_mutual
FROM root_vertices LEFT JOIN ties USING (id) GROUP BY id
