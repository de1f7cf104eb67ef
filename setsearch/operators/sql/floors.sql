-- The lowest floor of each category and set size.
SELECT category, set_size, min(score_floor) AS score_floor FROM tiers GROUP BY ALL
