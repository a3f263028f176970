SELECT src, dst, count(*) AS n_edges, max(row_key) AS row_key, arg_max(label, row_key) AS label,
       sum(weight) AS total_weight
FROM root_edges GROUP BY src, dst
