SELECT o.row_id, o.market_id, o.category, o.item_id, o.damage, o.rof, o.price,
       (count(*) FILTER (p.damage > o.damage OR p.rof < o.rof OR p.price < o.price))::INT AS beaten_by
FROM ${current_singles} o
JOIN ${current_singles} p ON p.category = o.category AND p.damage >= o.damage AND p.rof <= o.rof AND p.price <= o.price
GROUP BY ALL
HAVING beaten_by < 4
