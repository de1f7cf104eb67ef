WITH limited AS (
    SELECT market_id, tier_name, min(total_price) AS limited_price FROM ${sets:current_candidates} GROUP BY ALL
), unlimited AS (
    SELECT market_id, tier_name, min(total_price) AS open_price, arg_min(members, set_rank) AS open_members
    FROM ${sets:open_candidates} JOIN tiers USING (category, set_size)
    WHERE score >= target_score
    GROUP BY ALL
)
SELECT market_id, tier_name, limited_price, open_price, open_members, limited_price - open_price AS overpayment
FROM ${current_tiers} LEFT JOIN limited USING (market_id, tier_name) LEFT JOIN unlimited USING (market_id, tier_name)
