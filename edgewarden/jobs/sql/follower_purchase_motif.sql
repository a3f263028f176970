WITH matches AS (
    SELECT a.buyer, a.product_id, count(DISTINCT b.buyer) AS n
    FROM root_edges JOIN purchases AS a ON a.buyer = src
    JOIN purchases AS b ON b.buyer = dst AND b.product_id = a.product_id
    WHERE label = 'follows' AND b.bought_at < a.bought_at GROUP BY ALL
)
SELECT product_id, count(*) AS n_buyers, coalesce(sum(n), 0)::BIGINT AS n_matches, count(n) AS n_influenced
FROM purchases LEFT JOIN matches USING (buyer, product_id) GROUP BY product_id
