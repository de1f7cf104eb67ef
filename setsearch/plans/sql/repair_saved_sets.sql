SELECT set_id, saved_score, kept_count, lost_count, members, score, total_price
FROM ${broken_sets} LEFT JOIN (SELECT * FROM ${sets:repair_candidates} WHERE set_rank = 1) USING (set_id)
