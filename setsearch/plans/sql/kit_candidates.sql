-- Each kit's items, searched for every set size of their category and for any score.
SELECT * REPLACE ('' AS contract_id), struct_pack(owner_id, market_id, category, set_size) AS search, 0 AS min_score,
       false AS required, 0 AS contract_price
FROM ${kit_items} JOIN ${floors} USING (category)
