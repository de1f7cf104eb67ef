WITH lines AS (
    SELECT DISTINCT *, false AS from_feed FROM listings
    UNION ALL BY NAME
    SELECT *, true AS from_feed FROM ${feed_listings}
)
SELECT market_id, category, row_number() OVER (PARTITION BY market_id, category ORDER BY row_id)::INT AS line_no,
       taken_at, item_id, damage, rof, cpu, dps, contract_id, multi_item, price
FROM lines JOIN ${stored_pools} USING (market_id, category, taken_at, from_feed)
