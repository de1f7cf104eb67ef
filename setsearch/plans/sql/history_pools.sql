-- Every pool of the listings and of the feed, which wins a tie, with the run of three that brings it.
WITH versions AS (
    SELECT market_id, category, taken_at, false AS from_feed, 1 AS ranked_in FROM ${pools}
    UNION ALL
    SELECT market_id, category, taken_at, true, if(landed_at::DATE < (SELECT max(taken_at)::DATE FROM payloads), 2, 3)
    FROM ${used_bodies}
)
SELECT * FROM versions
QUALIFY row_number() OVER (PARTITION BY market_id, category, taken_at ORDER BY from_feed DESC) = 1
