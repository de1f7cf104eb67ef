WITH landed AS (
    SELECT * FROM ${feed_listings} ANTI JOIN ${pools} USING (market_id, category, taken_at)
    WHERE damage > 0 AND rof > 0
    QUALIFY pos = min(pos) OVER (PARTITION BY fetch_id, item_id)
)
SELECT item_id, count(*) AS sightings, count(DISTINCT market_id) AS market_count, min(taken_at) AS first_seen,
       max(taken_at) AS last_seen, min(price) AS lowest_price,
       first(market_id ORDER BY taken_at DESC, market_id, category) AS last_market_id,
       first(contract_id ORDER BY taken_at DESC, market_id, category) AS last_contract_id,
       first(price ORDER BY taken_at DESC, market_id, category) AS last_price
FROM (SELECT * FROM ${offers} UNION ALL BY NAME SELECT * FROM landed)
GROUP BY item_id
