-- What the admitted requests ask for, once each.
SELECT min(request_id) AS search_id, owner_id, score_floor
FROM ${resolved_requests}
WHERE score_floor IS NOT NULL AND taken_at IS NOT NULL
GROUP BY market_id, category, taken_at, set_size, min_dps, max_price, owner_id, score_floor
