-- The offers of all those pools that are within each tier's limits, searched for the tier's floor.
WITH lines AS (
    SELECT *, false AS from_feed FROM (SELECT DISTINCT * FROM listings)
    UNION ALL BY NAME
    SELECT *, true AS from_feed FROM ${feed_listings}
), on_sale AS MATERIALIZED (
    SELECT *, arg_min(price, row_id) OVER (PARTITION BY market_id, category, taken_at, contract_id) AS contract_price
    FROM lines JOIN ${history_pools} USING (market_id, category, taken_at, from_feed)
    QUALIFY row_id = min(row_id) FILTER (isfinite(damage + rof + cpu + dps) AND damage > 0 AND rof > 0)
                     OVER (PARTITION BY market_id, category, taken_at, item_id)
)
SELECT *, struct_pack(market_id, taken_at, tier_name, target_score) AS search, score_floor AS min_score, false AS required
FROM on_sale JOIN tiers USING (category)
WHERE dps >= min_dps AND price <= max_price
