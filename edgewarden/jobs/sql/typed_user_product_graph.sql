WITH sales AS (
    SELECT unnest([src, dst]) AS id, true AS sold, if(e.quantity > 0, e.quantity, 1) * d.price AS paid
    FROM root_edges AS e JOIN root_vertices AS s ON s.id = src JOIN root_vertices AS d ON d.id = dst
    WHERE e.label = 'bought' AND s.type = 'user' AND d.type = 'product'
)
SELECT id, type AS vertex_type, name, if(type = 'product', price, NULL) AS price,
       count(sold) AS n_purchases, coalesce(sum(paid), 0) AS amount
FROM root_vertices LEFT JOIN sales USING (id) WHERE type IN ('user', 'product') GROUP BY ALL
