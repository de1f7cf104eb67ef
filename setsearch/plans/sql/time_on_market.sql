WITH periods AS MATERIALIZED (
    SELECT category, CASE WHEN price < 300000000 THEN 'low' WHEN price < 1000000000 THEN 'middle' ELSE 'high' END AS price_band,
           ((epoch_us(coalesce(valid_to, taken_at)) - epoch_us(valid_from)) // 86400000000)::INT AS days,
           valid_to IS NOT NULL AS has_ended
    FROM ${offer_history_merge} JOIN ${pools} USING (market_id, category)
    WHERE recency = 1
), steps AS (
    SELECT category, price_band, day_count, count(*) FILTER (days >= day_count) AS at_risk,
           count(*) FILTER (has_ended AND days = day_count) AS ended
    FROM (SELECT DISTINCT category, price_band, days AS day_count FROM periods WHERE has_ended)
    JOIN periods USING (category, price_band)
    GROUP BY ALL
)
SELECT *, product(1 - ended / at_risk) OVER (PARTITION BY category, price_band ORDER BY day_count) AS still_offered FROM steps
