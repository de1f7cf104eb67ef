WITH tried AS (
    SELECT *, unnest([100, 80, 60]) AS price_percent FROM (SELECT tier_name, unnest([0, 1, 2, 3]) AS dps_raise FROM tiers)
), within AS MATERIALIZED (
    SELECT market_id, taken_at, tier_name, dps_raise, price_percent, set_size, list(item_id) AS allowed
    FROM ${target_candidates} JOIN tried USING (tier_name)
    WHERE dps >= min_dps + dps_raise AND 100 * price <= max_price * price_percent
    GROUP BY ALL
), work AS (
    SELECT tier_name, dps_raise, price_percent,
           sum(round(list_product([(len(allowed) - i) / (i + 1) FOR i IN range(set_size)])))::BIGINT AS set_count
    FROM within
    GROUP BY ALL
), cheapest AS MATERIALIZED (
    SELECT * FROM ${sets:target_candidates}
    QUALIFY total_price = min(total_price) OVER (PARTITION BY market_id, taken_at, tier_name)
), matches AS (
    SELECT tier_name, dps_raise, price_percent, count(DISTINCT (market_id, taken_at)) AS reported,
           count(DISTINCT (market_id, taken_at)) FILTER (list_has_all(allowed, item_ids)) AS found
    FROM cheapest JOIN tried USING (tier_name) LEFT JOIN within USING (market_id, taken_at, tier_name, dps_raise, price_percent)
    GROUP BY ALL
)
SELECT tier_name, dps_raise, price_percent, coalesce(set_count, 0) AS candidate_sets, coalesce(reported, 0) AS pools_reported,
       coalesce(found, 0) AS pools_matched,
       row_number() OVER (
           PARTITION BY tier_name ORDER BY 100 * pools_matched < 95 * pools_reported, candidate_sets, dps_raise, price_percent DESC
       ) = 1 AS chosen
FROM tried
LEFT JOIN work USING (tier_name, dps_raise, price_percent)
LEFT JOIN matches USING (tier_name, dps_raise, price_percent)
