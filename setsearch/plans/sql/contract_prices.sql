SELECT market_id, category, taken_at, contract_id, arg_min(price, row_id) AS price, min(price) AS lowest_price,
       max(price) AS highest_price, count(DISTINCT item_id) AS item_count, coalesce(bool_or(multi_item), false) AS multi_item
FROM listings
GROUP BY ALL
