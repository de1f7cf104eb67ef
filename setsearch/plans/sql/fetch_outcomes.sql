WITH refreshes AS (
    SELECT market_id, category, taken_at, count(*)::INT AS attempts, (count(*) - count(elements))::INT AS bad_attempts,
           min(fetch_id) AS first_id
    FROM ${attempts}
    GROUP BY ALL
)
SELECT market_id, category, taken_at, attempts, bad_attempts, fetch_id AS used_fetch_id, elements,
       floor((epoch_us(landed_at) - epoch_us(taken_at)) / 1e6)::BIGINT AS delay_seconds,
       CASE WHEN fetch_id = first_id THEN 'ok'
            WHEN fetch_id IS NOT NULL THEN 'retried'
            WHEN attempts >= 3 THEN 'failed'
            ELSE 'open'
       END AS outcome
FROM refreshes LEFT JOIN ${used_bodies} USING (market_id, category, taken_at)
