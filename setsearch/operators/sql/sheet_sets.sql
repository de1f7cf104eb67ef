-- The inventory sets that meet their category's limits, with their ranks.
WITH items AS MATERIALIZED (
    SELECT *, (status = 'required')::INT AS pinned,
           row_number() OVER (PARTITION BY owner_id, category ORDER BY status, row_id) AS place,
           count(*) FILTER (status = 'required') OVER (PARTITION BY owner_id, category) AS required_count
    FROM ${parse_inventory}
    WHERE status IN ('optional', 'required')
), sets AS (
    SELECT owner_id, category,
           [a.row_id, b.row_id, c.row_id, d.row_id] AS row_ids,
           concat_ws(',', a.item_id, b.item_id, c.item_id, d.item_id) AS members,
           list_reverse_sort([a.damage, b.damage, c.damage, d.damage]) AS x,
           list_reverse_sort([a.rof, b.rof, c.rof, d.rof]) AS y,
           round(x[1] + x[2] * 0.869e0 + x[3] * 0.571e0 + x[4] * 0.283e0, 6) AS weighted_damage,
           round(y[1] + y[2] * 0.869e0 + y[3] * 0.571e0 + y[4] * 0.283e0, 6) AS weighted_rof,
           a.price + b.price + c.price + d.price AS total_price
    FROM items a
    JOIN items b USING (owner_id, category)
    JOIN items c USING (owner_id, category)
    JOIN items d USING (owner_id, category)
    WHERE a.place < b.place AND b.place < c.place AND c.place < d.place
      AND a.pinned + b.pinned + c.pinned + d.pinned = a.required_count
)
SELECT *,
       row_number() OVER (
           PARTITION BY owner_id, category ORDER BY total_price, weighted_damage, weighted_rof, row_ids
       )::INT AS set_rank
FROM sets JOIN inventory_limits USING (category)
WHERE weighted_damage >= min_damage AND weighted_rof >= min_rof AND (total_price > max_price) IS NOT TRUE
