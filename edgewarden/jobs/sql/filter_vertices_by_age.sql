SELECT id, if(won['age'] SIMILAR TO '-?[0-9]{1,9}', try_cast(won['age'] AS INT), 0) AS age, name
FROM numeric_loaded WHERE kind = 'vertex' AND age > 15
