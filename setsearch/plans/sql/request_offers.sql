-- The offers within each request's limits.
SELECT *
FROM ${resolved_requests} JOIN ${offers} USING (market_id, category, taken_at)
WHERE (dps < min_dps) IS NOT TRUE AND (price > max_price) IS NOT TRUE
