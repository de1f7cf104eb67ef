SELECT market_id, tier_name, contract_id, count(DISTINCT set_rank) AS set_count, min(set_rank) AS best_rank,
       min(total_price) AS lowest_price
FROM (SELECT *, unnest(item_ids) AS item_id FROM ${sets:current_candidates} WHERE set_rank <= 5000)
JOIN ${offers} USING (market_id, category, taken_at, item_id)
GROUP BY ALL
