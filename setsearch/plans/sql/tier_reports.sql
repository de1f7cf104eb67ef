SELECT market_id, tier_name, set_rank, workbook, set_size || ' Set: DPS ' || target_score AS title, members, score,
       total_cpu, contracts, total_price, format('{:,}', total_price) AS price_text, refresh_label
FROM ${sets:current_candidates}
JOIN tiers USING (tier_name, category)
JOIN categories USING (category)
LEFT JOIN ${latest_refresh} USING (market_id, category)
WHERE set_rank <= 5000
