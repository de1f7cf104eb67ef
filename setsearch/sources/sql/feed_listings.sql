-- The buyable elements, as listings.
SELECT *, pos AS row_id, 'item/' || source_id || '/' AS item_id, trunc(isk + plex * 5100000)::BIGINT AS price
FROM ${feed_elements}
WHERE reason IS NULL
