SELECT market_id, tier_name, set_size, members, score, total_price
FROM (SELECT market_id, tier_name, unnest([3, 4, 5]) AS set_size FROM ${current_tiers})
LEFT JOIN (SELECT * FROM ${sets:resized_candidates} WHERE set_rank = 1) USING (market_id, tier_name, set_size)
