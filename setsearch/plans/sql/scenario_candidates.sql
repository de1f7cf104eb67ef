-- The offers of each latest refresh that are within each tier's limits, at three rates for plex.
WITH priced AS (
    SELECT * REPLACE (trunc(isk + plex * plex_rate)::BIGINT AS price)
    FROM (SELECT *, unnest([4000000, 5100000, 6500000])::BIGINT AS plex_rate FROM ${feed_listings} WHERE is_latest)
), on_sale AS MATERIALIZED (
    SELECT *, arg_min(price, pos) OVER (PARTITION BY fetch_id, plex_rate, contract_id) AS contract_price
    FROM priced
    QUALIFY pos = min(pos) FILTER (damage > 0 AND rof > 0) OVER (PARTITION BY fetch_id, plex_rate, item_id)
)
SELECT *, struct_pack(market_id, taken_at, tier_name, plex_rate) AS search, target_score AS min_score, false AS required
FROM on_sale JOIN tiers USING (category)
WHERE dps >= min_dps AND price <= max_price
