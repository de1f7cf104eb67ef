SELECT request_id, owner_id, score_floor, max(score) FILTER (total_price = 0) AS baseline
FROM ${resolved_requests} LEFT JOIN ${sets:upgrade_candidates} USING (request_id, owner_id)
WHERE owner_id IS NOT NULL
GROUP BY ALL
