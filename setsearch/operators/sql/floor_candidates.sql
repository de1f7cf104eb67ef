-- The offers within each tier's limits, searched for the tier's floor.
SELECT *, struct_pack(market_id, category, taken_at, recency, tier_name) AS search, score_floor AS min_score, false AS required
FROM ${offers} JOIN tiers USING (category)
WHERE dps >= min_dps AND price <= max_price
