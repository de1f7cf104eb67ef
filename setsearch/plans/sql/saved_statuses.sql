-- Whether each saved set can be scored.
SELECT set_id,
       CASE WHEN count(slot) = 0 THEN 'empty'
            WHEN count(row_id) < count(slot) OR count(base_damage) = 0 THEN 'missing'
            WHEN count(DISTINCT item_id) < count(slot) THEN 'repeat'
            ELSE 'ok'
       END AS status
FROM (SELECT DISTINCT set_id FROM saved_sets) LEFT JOIN ${saved_entries} USING (set_id)
GROUP BY set_id
