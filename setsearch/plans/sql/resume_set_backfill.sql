SELECT market_id, category, taken_at, tier_name, count(score) AS stored_sets,
       count(*) FILTER (score >= target_score) AS target_sets, max(score) AS best_score, min(score) AS worst_score
FROM ${pools}
JOIN tiers USING (category)
LEFT JOIN ${score_sets} USING (market_id, category, taken_at, tier_name)
GROUP BY ALL
