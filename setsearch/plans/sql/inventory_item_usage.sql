WITH usage AS (
    SELECT row_id, count(*) AS set_count, min(set_rank) AS best_rank, min(total_price) AS lowest_price
    FROM (SELECT *, unnest(row_ids) AS row_id FROM ${sheet_sets})
    GROUP BY row_id
), sheets AS (
    SELECT owner_id, category, count(*) AS sheet_count FROM ${sheet_sets} GROUP BY ALL
)
SELECT row_id, owner_id, category, item_id, coalesce(set_count, 0) AS set_count, best_rank, lowest_price,
       CASE WHEN sheet_count IS NULL THEN 'no_sets'
            WHEN best_rank IS NULL THEN 'surplus'
            WHEN set_count = sheet_count THEN 'essential'
            ELSE 'useful'
       END AS verdict
FROM ${parse_inventory} LEFT JOIN usage USING (row_id) LEFT JOIN sheets USING (owner_id, category)
WHERE status IN ('required', 'optional')
