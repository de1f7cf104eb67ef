WITH days AS (
    SELECT market_id, tier_name, taken_at::DATE AS listed_on, min(total_price) AS lowest_price
    FROM ${cheapest_sets} JOIN ${pools} USING (market_id, category, taken_at)
    WHERE closes_day
    GROUP BY ALL
)
SELECT *, lowest_price - lag(lowest_price) OVER series AS price_change,
       min(lowest_price) OVER (series RANGE INTERVAL 6 DAYS PRECEDING) AS week_low,
       rank() OVER (PARTITION BY tier_name, listed_on ORDER BY lowest_price)::INT AS market_rank
FROM days
WINDOW series AS (PARTITION BY market_id, tier_name ORDER BY listed_on)
