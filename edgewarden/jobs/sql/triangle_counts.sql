SELECT id, count(dst) AS degree, (coalesce(sum(n_common), 0) // 2)::BIGINT AS n_triangles,
       if(degree < 2, 0, n_triangles / (degree * (degree - 1) / 2)) AS clustering
FROM member_ids LEFT JOIN common_neighbours ON src = id GROUP BY id
