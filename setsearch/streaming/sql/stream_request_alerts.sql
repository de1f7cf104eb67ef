SELECT request_id, item_id, taken_at AS first_seen, contract_id, price
FROM (SELECT DISTINCT * FROM search_requests) JOIN ${usable_rows} USING (market_id, category)
WHERE taken_at > requested_at AND taken_at <= requested_at + INTERVAL 48 HOURS
  AND (dps < min_dps) IS NOT TRUE AND (price > max_price) IS NOT TRUE
QUALIFY row_number() OVER (PARTITION BY request_id, item_id ORDER BY taken_at, row_id) = 1
