WITH totals AS (
    SELECT set_id, round(8000 * base_damage * product(damage_effect) / (base_cycle * product(rof_effect)), 6) AS score,
           sum(cpu) AS total_cpu, '[' || string_agg('''' || contract_id || '''', ', ' ORDER BY slot) || ']' AS contracts,
           sum(contract_price) AS one_by_one
    FROM ${saved_members} JOIN ${member_ranks} USING (set_id, slot)
    GROUP BY set_id, base_damage, base_cycle
), paid AS (
    SELECT set_id, sum(price)::BIGINT AS total_price FROM ${set_shopping_list} GROUP BY set_id
)
SELECT set_id, status, score, total_cpu, contracts, total_price, (one_by_one - total_price)::BIGINT AS bundle_saving
FROM ${saved_statuses} LEFT JOIN totals USING (set_id) LEFT JOIN paid USING (set_id)
