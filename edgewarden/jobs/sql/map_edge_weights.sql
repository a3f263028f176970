SELECT row_key, src, dst, weight, (stated > 0) IS NOT TRUE AS is_default,
       weight / sum(weight) OVER (PARTITION BY src) AS share
FROM root_edges
