SELECT market_id, category, taken_at, item_id,
       CASE WHEN o.row_id IS NULL THEN 'new'
            WHEN n.row_id IS NULL THEN 'gone'
            WHEN o.contract_id <> n.contract_id THEN 'relisted'
            WHEN o.price <> n.price THEN 'repriced'
            WHEN o.damage <> n.damage OR o.rof <> n.rof OR o.cpu <> n.cpu OR o.dps <> n.dps THEN 'corrected'
       END AS change_kind,
       o.price AS old_price, n.price AS new_price, o.contract_id AS old_contract_id, n.contract_id AS new_contract_id
FROM (SELECT * REPLACE (next_at AS taken_at) FROM ${offers} WHERE next_at IS NOT NULL) o
FULL JOIN ${offers} n USING (market_id, category, taken_at, item_id)
WHERE change_kind IS NOT NULL
