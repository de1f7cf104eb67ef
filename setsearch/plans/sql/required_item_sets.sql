SELECT request_id, set_rank, members, score, total_cpu, contracts, total_price
FROM ${sets:pinned_candidates}
WHERE set_rank <= 5000
