-- The candidates of each distinct search, for its floor.
WITH items AS (
    SELECT * REPLACE ([0, row_id] AS row_id) FROM ${request_offers} WHERE owner_id IS NULL
    UNION ALL BY NAME
    SELECT * EXCLUDE (search, min_score, required) FROM ${upgrade_candidates}
)
SELECT *, struct_pack(search_id := request_id) AS search, score_floor AS min_score, false AS required
FROM items
WHERE request_id IN (SELECT search_id FROM ${distinct_searches})
