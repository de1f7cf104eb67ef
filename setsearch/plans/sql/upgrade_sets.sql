WITH upgrades AS (
    SELECT request_id, row_number() OVER (PARTITION BY request_id ORDER BY set_rank)::INT AS set_rank, owner_id, members,
           score, total_cpu, contracts, total_price, baseline
    FROM ${sets:upgrade_candidates} JOIN ${free_baseline} USING (request_id, owner_id)
    WHERE score >= baseline
)
SELECT * FROM upgrades WHERE set_rank <= 5000
