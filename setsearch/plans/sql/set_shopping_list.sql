WITH needed AS (
    SELECT set_id, market_id, category, taken_at, contract_id, contract_price AS price, min(slot) AS first_slot,
           count(*)::INT AS member_count
    FROM ${saved_members}
    GROUP BY ALL
)
SELECT set_id, contract_id, needed.price, first_slot, member_count,
       (count(DISTINCT item_id) FILTER (NOT list_contains(item_ids, item_id)))::INT AS extra_items
FROM needed
JOIN listings USING (market_id, category, taken_at, contract_id)
JOIN (SELECT DISTINCT set_id, item_ids FROM saved_sets) USING (set_id)
GROUP BY ALL
