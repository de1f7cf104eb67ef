WITH lines AS (
    SELECT *,
           lag(shown_at IGNORE NULLS) OVER (PARTITION BY market_id, category ORDER BY seq) AS appended_before,
           lag(shown_at) OVER (PARTITION BY market_id, category ORDER BY shown_at) AS time_before
    FROM ${log_times}
)
SELECT market_id, category, count(*) AS line_count, count(*) - count(shown_at) AS unreadable, max(shown_at) AS latest_at,
       count(*) FILTER (shown_at < appended_before) AS out_of_order,
       nullif(max(date_diff('second', time_before, shown_at)), 0) AS longest_gap_seconds,
       date_diff('second', max(shown_at), (SELECT max(shown_at) FROM lines)) AS stale_seconds
FROM lines
GROUP BY market_id, category
