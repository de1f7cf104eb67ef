SELECT request_id, set_rank, taken_at, members, score, total_cpu, contracts, total_price
FROM ${sets:market_request_candidates}
WHERE set_rank <= 5000
