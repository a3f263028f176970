SELECT v.row_key, kept.id, kept.row_key AS kept_key,
       len([n FOR n IN v.names IF NOT list_contains(kept.names, n)])::INT AS n_lost,
       len([n FOR n IN v.names IF list_contains(kept.names, n) AND v.won[n] IS DISTINCT FROM kept.won[n]])::INT
           AS n_conflicts
FROM root_elements AS v JOIN root_vertices AS kept ON kept.id = v.long_id AND kept.row_key != v.row_key
