-- All current offers, searched for every set size of their category and for any score.
SELECT *, struct_pack(market_id, category, set_size) AS search, 0 AS min_score, false AS required
FROM ${offers} JOIN ${floors} USING (category)
WHERE recency = 1
