-- The first good body of each refresh, and whether that refresh is its market and category's latest.
SELECT *, taken_at = max(taken_at) OVER (PARTITION BY market_id, category) AS is_latest
FROM ${attempts}
WHERE elements IS NOT NULL
QUALIFY fetch_id = min(fetch_id) OVER (PARTITION BY market_id, category, taken_at)
