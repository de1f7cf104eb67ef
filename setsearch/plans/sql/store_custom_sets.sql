SELECT market_id, category, taken_at, set_size, count(score) AS stored_sets, max(score) AS best_score,
       min(total_price) AS lowest_price
FROM ${pools}
JOIN ${floors} USING (category)
LEFT JOIN ${sets:unlimited_candidates} USING (market_id, category, set_size)
WHERE recency = 1
GROUP BY ALL
