SELECT market_id, tier_name, workbook, set_size || ' Set: DPS ' || target_score AS title, taken_at,
       count(score) AS set_count, min(total_price) AS lowest_price, max(total_price) AS highest_price, refresh_label
FROM ${current_tiers}
JOIN categories USING (category)
LEFT JOIN (SELECT * FROM ${sets:current_candidates} WHERE set_rank <= 5000) USING (market_id, category, taken_at, tier_name)
LEFT JOIN ${latest_refresh} USING (market_id, category)
GROUP BY ALL
