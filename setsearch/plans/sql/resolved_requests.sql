-- Each request once, with its floor and the latest pool not after it.
SELECT *,
       (SELECT max(p.taken_at) FROM ${pools} p
        WHERE p.market_id = r.market_id AND p.category = r.category AND p.taken_at <= r.requested_at) AS taken_at
FROM (SELECT DISTINCT * FROM search_requests) r LEFT JOIN ${floors} USING (category, set_size)
