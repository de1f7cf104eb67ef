-- The candidates of the requests with an owner: offers first, then the kit, which wins an item that is in both.
WITH items AS (
    SELECT request_id, false AS owned, row_id, item_id, damage, rof, cpu, contract_id, contract_price FROM ${request_offers}
    UNION ALL
    SELECT request_id, true, row_id, item_id, damage, rof, cpu, contract_id, coalesce(contract_price, 0)
    FROM ${resolved_requests}
    JOIN (SELECT * REPLACE (coalesce(contract_id, '') AS contract_id) FROM ${kit_items}) USING (owner_id, market_id, category)
    LEFT JOIN ${price_list} USING (market_id, category, taken_at, contract_id)
)
SELECT * REPLACE ([owned::BIGINT, row_id] AS row_id), struct_pack(request_id, owner_id) AS search,
       score_floor AS min_score, false AS required
FROM items JOIN ${resolved_requests} USING (request_id)
WHERE owner_id IS NOT NULL AND score_floor IS NOT NULL
QUALIFY owned = max(owned) OVER (PARTITION BY request_id, item_id)
