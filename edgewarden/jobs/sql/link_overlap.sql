SELECT src AS low_id, dst AS high_id, n_common,
       n_common / greatest(src_degree + dst_degree - 2 - n_common, 1) AS overlap
FROM common_neighbours WHERE src < dst
