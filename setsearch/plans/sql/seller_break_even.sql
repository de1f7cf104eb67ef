WITH alone AS (
    SELECT row_id, tier_name, total_price AS price_without FROM ${sets:partner_candidates} WHERE set_rank = 1
), completed AS (
    SELECT row_id, tier_name, array_to_string(item_ids[:-2], ',') AS partners, score, total_price AS partner_price
    FROM ${sets:sale_candidates}
    WHERE set_rank = 1
)
SELECT row_id, tier_name, owner_id, price_without, partners, score, partner_price, price_without - partner_price AS break_even
FROM ${kit_items}
JOIN tiers USING (category)
LEFT JOIN alone USING (row_id, tier_name)
LEFT JOIN completed USING (row_id, tier_name)
