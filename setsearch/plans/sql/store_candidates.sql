-- The offers of the store of latest listings that are within each tier's limits, searched for the tier's floor.
WITH on_sale AS MATERIALIZED (
    SELECT *, line_no AS row_id, arg_min(price, line_no) OVER (PARTITION BY market_id, category, contract_id) AS contract_price
    FROM ${listing_store_replace}
    QUALIFY line_no = min(line_no) FILTER (isfinite(damage + rof + cpu + dps) AND damage > 0 AND rof > 0)
                      OVER (PARTITION BY market_id, category, item_id)
)
SELECT *, struct_pack(market_id, tier_name, target_score) AS search, score_floor AS min_score, false AS required
FROM on_sale JOIN tiers USING (category)
WHERE dps >= min_dps AND price <= max_price
