-- The current offers for each set that can be repaired; its kept members are required.
SELECT *, struct_pack(set_id) AS search, saved_score AS min_score, list_contains(item_ids, item_id) AS required
FROM ${broken_sets} JOIN ${offers} USING (market_id, category)
WHERE recency = 1 AND kept_count >= lost_count
