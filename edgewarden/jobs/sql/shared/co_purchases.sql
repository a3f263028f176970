-- The buyers that two different products share.
SELECT a.product_id, b.product_id AS other_id, count(*) AS n_buyers
FROM purchases AS a JOIN purchases AS b USING (buyer)
WHERE a.product_id != b.product_id GROUP BY ALL
