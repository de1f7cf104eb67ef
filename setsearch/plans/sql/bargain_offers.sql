SELECT o.row_id, o.market_id, o.category, o.item_id, o.dps, o.price, count(*) AS peer_count,
       count(*) FILTER (p.price < o.price) AS cheaper_peers
FROM ${current_singles} o
JOIN ${current_singles} p ON p.category = o.category AND p.row_id <> o.row_id AND p.dps BETWEEN o.dps - 0.5e0 AND o.dps + 0.5e0
GROUP BY ALL
HAVING peer_count >= 5 AND 20 * cheaper_peers <= peer_count
