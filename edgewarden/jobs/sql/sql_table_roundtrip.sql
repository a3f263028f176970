SELECT pair_key AS key, pair_value AS value, count(*) OVER () AS total_rows FROM kv_pairs
