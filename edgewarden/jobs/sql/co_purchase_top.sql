SELECT product_id, row_number() OVER (PARTITION BY product_id ORDER BY n_buyers DESC, other_id)::INT AS place,
       other_id, n_buyers
FROM co_purchases QUALIFY place <= 5
