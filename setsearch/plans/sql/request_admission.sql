WITH items AS (
    SELECT request_id, item_id FROM ${request_offers}
    UNION
    SELECT request_id, item_id FROM ${resolved_requests} JOIN ${kit_items} USING (owner_id, market_id, category)
), counted AS (
    SELECT request_id, set_size, taken_at, count(item_id) AS n,
           CASE WHEN workbook IS NULL THEN 'unknown_category'
                WHEN score_floor IS NULL THEN 'no_floor'
                WHEN taken_at IS NULL THEN 'no_pool'
                ELSE 'ok'
           END AS status
    FROM ${resolved_requests} LEFT JOIN categories USING (category) LEFT JOIN items USING (request_id)
    GROUP BY ALL
)
SELECT request_id, status, taken_at, n AS item_count,
       round(list_product([(n - i) / (i + 1) FOR i IN range(set_size)]))::BIGINT AS candidate_sets
FROM counted WHERE status = 'ok'
UNION ALL
SELECT request_id, status, NULL, NULL, NULL FROM counted WHERE status <> 'ok'
