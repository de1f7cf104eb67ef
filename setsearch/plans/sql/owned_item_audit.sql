WITH on_sale AS MATERIALIZED (
    SELECT * FROM listings JOIN ${pools} USING (market_id, category, taken_at) WHERE recency = 1
), checked AS (
    SELECT *,
           (SELECT arg_min(l.price, l.row_id) FROM on_sale l
            WHERE l.market_id = o.market_id AND l.category = o.category AND l.contract_id = o.contract_id) AS contract_price,
           EXISTS (SELECT 1 FROM on_sale l
                   WHERE l.market_id = o.market_id AND l.category = o.category AND l.item_id = o.item_id) AS listed
    FROM (SELECT DISTINCT * FROM owned_items) o
)
SELECT row_id, owner_id,
       CASE WHEN (item_id <> '' AND isfinite(damage) AND isfinite(rof) AND isfinite(cpu) AND damage > 0 AND rof > 0) IS NOT TRUE
            THEN 'invalid'
            WHEN in_kit IS NULL THEN 'repeat'
            WHEN contract_price IS NOT NULL THEN 'charged'
            WHEN listed THEN 'listed'
            ELSE 'free'
       END AS status,
       CASE WHEN status = 'charged' THEN contract_price END AS charged_price
FROM checked LEFT JOIN (SELECT row_id, true AS in_kit FROM ${kit_items}) USING (row_id)
