-- Every entry of every saved set, with its offer if it has one.
SELECT *
FROM (
    SELECT set_id, market_id, category, taken_at, unnest(item_ids) AS item_id, generate_subscripts(item_ids, 1)::INT AS slot
    FROM (SELECT DISTINCT * FROM saved_sets)
)
LEFT JOIN ${offers} USING (market_id, category, taken_at, item_id)
LEFT JOIN ${bases} USING (category)
