-- The latest pool of each market and category, from the listings or from the feed, which wins a tie.
WITH versions AS (
    SELECT market_id, category, taken_at, false AS from_feed FROM ${pools}
    UNION ALL
    SELECT market_id, category, taken_at, true FROM ${used_bodies}
)
SELECT * FROM versions
QUALIFY row_number() OVER (PARTITION BY market_id, category ORDER BY taken_at DESC, from_feed DESC) = 1
