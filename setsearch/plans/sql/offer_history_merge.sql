WITH runs AS (
    SELECT *, pool_no - row_number() OVER (PARTITION BY market_id, category, item_id, contract_id, price ORDER BY pool_no) AS run
    FROM ${offers}
)
SELECT market_id, category, item_id, min(taken_at) AS valid_from, last(next_at ORDER BY taken_at) AS valid_to,
       contract_id, price, count(*) AS pool_count
FROM runs
GROUP BY market_id, category, item_id, contract_id, price, run
