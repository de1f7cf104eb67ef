WITH unbeaten AS (
    SELECT * FROM ${sets:open_candidates}
    QUALIFY (score <= max(score) OVER (
        PARTITION BY market_id, category, set_size ORDER BY total_price, score DESC, set_rank
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
    )) IS NOT TRUE
)
SELECT market_id, category, set_size,
       row_number() OVER (PARTITION BY market_id, category, set_size ORDER BY total_price)::INT AS step,
       members, score, total_price
FROM unbeaten
