WITH usage AS (
    SELECT market_id, tier_name, item_id, count(*) AS set_count, min(set_rank) AS best_rank
    FROM (SELECT *, unnest(item_ids) AS item_id FROM ${sets:current_candidates} WHERE set_rank <= 5000)
    GROUP BY ALL
)
SELECT market_id, tier_name, item_id, set_count, set_count / least(count(*), 5000) AS report_share, best_rank,
       min(total_price) FILTER (NOT list_contains(item_ids, item_id)) AS price_without
FROM usage JOIN ${sets:current_candidates} USING (market_id, tier_name)
GROUP BY market_id, tier_name, item_id, set_count, best_rank
