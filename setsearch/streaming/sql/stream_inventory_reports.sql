SELECT owner_id, category, line_count, count(set_rank) AS set_count, arg_min(members, set_rank) AS members,
       min(total_price) AS total_price
FROM (SELECT owner_id, category, count(DISTINCT row_id) AS line_count FROM inventory_lines GROUP BY ALL)
LEFT JOIN ${inventory_sets} USING (owner_id, category)
GROUP BY ALL
