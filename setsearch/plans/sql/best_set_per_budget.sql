WITH asked AS (
    SELECT market_id, category, set_size, (unnest([0.5, 1, 2, 3, 5, 10]) * 1e9)::BIGINT AS budget
    FROM ${pools} JOIN ${floors} USING (category)
    WHERE recency = 1
), best AS (
    SELECT * FROM asked JOIN ${sets:open_candidates} USING (market_id, category, set_size)
    WHERE total_price <= budget
    QUALIFY row_number() OVER (PARTITION BY market_id, category, set_size, budget ORDER BY score DESC, set_rank) = 1
)
SELECT market_id, category, set_size, budget, members, score, total_price
FROM asked LEFT JOIN best USING (market_id, category, set_size, budget)
