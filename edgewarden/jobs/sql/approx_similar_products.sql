WITH sizes AS (SELECT product_id AS id, count(*) AS n FROM purchases GROUP BY ALL)
SELECT product_id AS low_id, other_id AS high_id, n_buyers AS n_shared, n_buyers / (a.n + b.n - n_buyers) AS jaccard
FROM co_purchases JOIN sizes AS a ON a.id = product_id JOIN sizes AS b ON b.id = other_id
WHERE product_id < other_id AND n_buyers >= 2 AND 5 * n_buyers >= 2 * (a.n + b.n - n_buyers)
