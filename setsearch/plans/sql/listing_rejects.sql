SELECT fetch_id, pos, market_id, category, taken_at, source_id, reason FROM ${feed_elements} WHERE reason IS NOT NULL
UNION ALL
SELECT fetch_id, 0, market_id, category, taken_at, NULL, 'bad_body' FROM ${attempts} WHERE elements IS NULL
