SELECT set_id, slot, item_id,
       row_number() OVER (PARTITION BY set_id ORDER BY damage DESC, slot)::INT AS damage_rank,
       row_number() OVER (PARTITION BY set_id ORDER BY rof, slot)::INT AS rof_rank,
       exp(-pow((damage_rank - 1) / 2.67e0, 2)) AS damage_weight, exp(-pow(rof_rank / 2.67e0, 2)) AS rof_weight,
       1 + (damage - 1) * damage_weight AS damage_effect, 1 - (1 - rof) * rof_weight AS rof_effect
FROM ${saved_members}
