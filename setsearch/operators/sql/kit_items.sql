-- The first valid row of each item that an owner keeps in a market and category.
SELECT *
FROM (SELECT DISTINCT * FROM owned_items)
WHERE item_id <> '' AND isfinite(damage) AND isfinite(rof) AND isfinite(cpu) AND damage > 0 AND rof > 0
QUALIFY row_id = min(row_id) OVER (PARTITION BY owner_id, market_id, category, item_id)
