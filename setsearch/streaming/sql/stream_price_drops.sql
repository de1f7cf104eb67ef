SELECT market_id, category, item_id, max(taken_at) AS latest_at, first(price ORDER BY taken_at DESC, row_id) AS latest_price,
       first(taken_at ORDER BY price DESC, taken_at) AS peak_at, max(price) AS peak_price
FROM listings
WHERE NOT multi_item AND price > 0
GROUP BY ALL
HAVING 10 * latest_price <= 9 * peak_price
