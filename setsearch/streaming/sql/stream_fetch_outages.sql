WITH failures AS (
    SELECT *, (landed_at <= lag(landed_at) OVER (PARTITION BY market_id ORDER BY landed_at) + INTERVAL 10 MINUTES) IS NOT TRUE AS opens
    FROM ${attempts}
    WHERE elements IS NULL
)
SELECT market_id, min(landed_at) AS started_at, max(landed_at) AS ended_at, count(*) AS failure_count,
       count(DISTINCT (category, taken_at)) AS refresh_count
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY market_id ORDER BY landed_at) AS outage FROM failures)
GROUP BY market_id, outage
