-- Each pair of neighbours, with the degree of the first and the neighbours that both have.
WITH lists AS (SELECT src AS id, list(dst) AS around FROM neighbours GROUP BY ALL)
SELECT src, dst, len(a.around) AS src_degree, len(b.around) AS dst_degree,
       len(list_intersect(a.around, b.around)) AS n_common
FROM neighbours JOIN lists AS a ON a.id = src JOIN lists AS b ON b.id = dst
