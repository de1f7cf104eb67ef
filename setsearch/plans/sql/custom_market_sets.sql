SELECT market_id, category, set_size, set_rank, members, score, total_cpu, contracts, total_price
FROM ${sets:unlimited_candidates}
WHERE set_rank <= 5000
