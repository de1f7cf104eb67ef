WITH report_members AS (
    SELECT market_id, category, taken_at, tier_name, set_rank, members, score, total_price, unnest(item_ids) AS item_id
    FROM ${sets:previous_candidates}
    WHERE set_rank <= 5000
), current_prices AS (
    SELECT market_id, category, contract_id, contract_price AS new_price
    FROM ${price_list} JOIN ${pools} USING (market_id, category, taken_at)
    WHERE recency = 1
), needed AS (
    SELECT market_id, tier_name, set_rank, members, score, total_price, contract_id, new_price, count(*) AS supplied
    FROM report_members
    JOIN ${offers} USING (market_id, category, taken_at, item_id)
    LEFT JOIN current_prices USING (market_id, category, contract_id)
    GROUP BY ALL
)
SELECT market_id, tier_name, set_rank, members, score, total_price AS reported_price,
       CASE WHEN count(new_price) = count(*) THEN sum(new_price)::BIGINT END AS current_price,
       coalesce(sum(supplied) FILTER (new_price IS NULL), 0)::INT AS unlisted_members
FROM needed
GROUP BY ALL
