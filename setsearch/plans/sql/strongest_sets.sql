WITH ranked AS (
    SELECT market_id, category, set_size,
           row_number() OVER (PARTITION BY market_id, category, set_size ORDER BY score DESC, set_rank)::INT AS set_rank,
           members, score, total_cpu, contracts, total_price
    FROM ${sets:open_candidates}
)
SELECT * FROM ranked WHERE set_rank <= 100
