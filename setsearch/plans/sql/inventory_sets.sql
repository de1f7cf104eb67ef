SELECT owner_id, category, set_rank, members, weighted_damage, weighted_rof, total_price FROM ${sheet_sets}
