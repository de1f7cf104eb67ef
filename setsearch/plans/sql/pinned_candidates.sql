-- The candidates of the requests whose pins can all be found. Pinned items are required, and come last.
WITH pinned AS (
    SELECT *, list_distinct(coalesce(item_ids, [])) AS pins
    FROM ${resolved_requests} JOIN (SELECT DISTINCT * FROM request_pins) USING (request_id)
    WHERE score_floor IS NOT NULL
), items AS (
    SELECT request_id, false AS owned, row_id, item_id, damage, rof, cpu, contract_id, contract_price
    FROM pinned JOIN ${offers} USING (market_id, category, taken_at)
    WHERE list_contains(pins, item_id) OR ((dps < min_dps) IS NOT TRUE AND (price > max_price) IS NOT TRUE)
    UNION ALL
    SELECT request_id, owned, row_id[2], item_id, damage, rof, cpu, contract_id, contract_price
    FROM ${upgrade_candidates}
    WHERE owned
), candidates AS (
    SELECT *, list_contains(pins, item_id) AS required
    FROM items JOIN pinned USING (request_id)
    QUALIFY owned = max(owned) OVER (PARTITION BY request_id, item_id)
)
SELECT * REPLACE ([required::BIGINT, owned::BIGINT, row_id] AS row_id), struct_pack(request_id) AS search,
       greatest(score_floor, target_score) AS min_score
FROM candidates
QUALIFY len(pins) = count(*) FILTER (required) OVER (PARTITION BY request_id)
