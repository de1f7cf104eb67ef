WITH kits AS (
    SELECT owner_id, market_id, category, set_size, score_floor, count(*)::INT AS item_count FROM ${kit_candidates} GROUP BY ALL
)
SELECT owner_id, market_id, category, set_size, item_count, members, score, (score >= score_floor) IS TRUE AS reaches_floor
FROM kits LEFT JOIN ${sets:kit_candidates} USING (owner_id, market_id, category, set_size)
QUALIFY row_number() OVER (PARTITION BY owner_id, market_id, category, set_size ORDER BY score DESC, set_rank) = 1
