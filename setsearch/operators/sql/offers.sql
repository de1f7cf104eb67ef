-- The first usable row of each item in a pool, with its contract's price and its pool's place.
SELECT *
FROM ${usable_rows}
JOIN ${price_list} USING (market_id, category, taken_at, contract_id)
JOIN ${pools} USING (market_id, category, taken_at)
QUALIFY row_id = min(row_id) OVER (PARTITION BY market_id, category, taken_at, item_id)
