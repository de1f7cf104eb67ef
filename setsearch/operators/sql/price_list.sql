-- The price of each contract's first row in a pool.
SELECT market_id, category, taken_at, contract_id, arg_min(price, row_id) AS contract_price FROM listings GROUP BY ALL
