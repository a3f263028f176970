-- Each buyer's first purchase of each product.
SELECT src AS buyer, dst AS product_id, min(written_at) AS bought_at
FROM root_edges WHERE label = 'bought' GROUP BY ALL
