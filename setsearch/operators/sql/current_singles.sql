-- The offers now on sale alone, at a real price.
SELECT * FROM ${offers} WHERE recency = 1 AND NOT multi_item AND price > 0
