SELECT market_id, category, taken_at, pos, item_id, damage, rof, cpu, dps, contract_id, multi_item, price
FROM ${feed_listings}
