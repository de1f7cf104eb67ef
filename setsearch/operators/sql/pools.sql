-- Every pool, with its place among the pools of its market and category.
SELECT *,
       row_number() OVER market AS pool_no,
       lag(taken_at) OVER market AS previous_at,
       lead(taken_at) OVER market AS next_at,
       row_number() OVER (PARTITION BY market_id, category ORDER BY taken_at DESC) AS recency,
       taken_at = max(taken_at) OVER (PARTITION BY market_id, category, taken_at::DATE) AS closes_day
FROM (SELECT DISTINCT market_id, category, taken_at FROM listings)
WINDOW market AS (PARTITION BY market_id, category ORDER BY taken_at)
