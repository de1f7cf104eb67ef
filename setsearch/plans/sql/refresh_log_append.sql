WITH lines AS (
    SELECT market_id, category, false AS is_new, seq AS place, log_text FROM refresh_log
    UNION ALL
    SELECT market_id, category, true, epoch_us(taken_at), strftime(taken_at, '[%d.%m.%y] Time - %H_%M_%S') FROM ${used_bodies}
)
SELECT market_id, category, count(*) AS line_count, count(*) FILTER (is_new) AS appended,
       last(log_text ORDER BY is_new, place) AS last_line
FROM lines
GROUP BY ALL
