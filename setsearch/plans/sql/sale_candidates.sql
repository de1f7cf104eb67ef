-- The same, with the owned item as a free and required last member.
SELECT * FROM ${partner_candidates}
UNION ALL
SELECT struct_pack(row_id, tier_name), category, set_size, target_score, true, [1, row_id], item_id, damage, rof, cpu, '', 0
FROM ${kit_items} JOIN tiers USING (category)
