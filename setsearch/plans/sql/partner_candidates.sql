-- For each owned item and tier, the current offers of other items within the tier's limits.
SELECT struct_pack(row_id := kit.row_id, tier_name := tier_name) AS search, category, set_size, min_score, required,
       [0, offer.row_id] AS row_id, offer.item_id, offer.damage, offer.rof, offer.cpu, offer.contract_id, contract_price
FROM ${kit_items} kit JOIN ${current_candidates} offer USING (market_id, category)
WHERE offer.item_id <> kit.item_id
