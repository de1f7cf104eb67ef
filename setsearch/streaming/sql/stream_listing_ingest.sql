SELECT market_id, category, taken_at, fetch_id, count(*) AS listing_count, count(DISTINCT item_id) AS item_count,
       count(DISTINCT contract_id) AS contract_count, min(price) AS lowest_price, max(price) AS highest_price
FROM ${feed_listings}
GROUP BY ALL
