WITH lines AS (
    SELECT market_id, category, count(*) AS n FROM ${listing_store_replace} GROUP BY ALL
), fitting AS (
    SELECT market_id, tier_name, count(*) AS n FROM ${store_candidates} GROUP BY ALL
), kept AS (
    SELECT market_id, tier_name, count(*) AS n FROM ${sets:store_candidates} GROUP BY ALL
), reports AS (
    SELECT market_id, tier_name, count(*) AS n, arg_min(members, set_rank) AS members, arg_min(score, set_rank) AS score,
           min(total_price) AS total_price, max(total_price) AS highest_price
    FROM (
        SELECT * FROM ${sets:store_candidates}
        WHERE score >= target_score
        QUALIFY row_number() OVER (PARTITION BY market_id, tier_name ORDER BY set_rank) <= 5000
    )
    GROUP BY market_id, tier_name
)
SELECT market_id, tier_name, from_feed, taken_at, coalesce(lines.n, 0) AS listing_count, coalesce(fitting.n, 0) AS offer_count,
       coalesce(kept.n, 0) AS stored_sets, coalesce(reports.n, 0) AS set_count, members, score, total_price, highest_price
FROM ${stored_pools}
JOIN tiers USING (category)
LEFT JOIN lines USING (market_id, category)
LEFT JOIN fitting USING (market_id, tier_name)
LEFT JOIN kept USING (market_id, tier_name)
LEFT JOIN reports USING (market_id, tier_name)
