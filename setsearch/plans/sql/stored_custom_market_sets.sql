WITH reports AS (
    SELECT *, (score_floor + unnest([0, 100]))::DOUBLE AS target
    FROM ${store_custom_sets} JOIN ${floors} USING (category, set_size)
), ranked AS (
    SELECT market_id, category, set_size, target,
           row_number() OVER (PARTITION BY market_id, category, set_size, target ORDER BY stored.set_rank)::INT AS set_rank,
           taken_at, stored_sets, members, score, total_cpu, contracts, total_price
    FROM reports JOIN ${sets:unlimited_candidates} AS stored USING (market_id, category, set_size)
    WHERE score >= target
)
SELECT * FROM ranked WHERE set_rank <= 5000
