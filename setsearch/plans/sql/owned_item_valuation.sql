WITH comparables AS (
    SELECT k.row_id, s.item_id, s.price,
           row_number() OVER (
               PARTITION BY k.row_id
               ORDER BY round(pow(100 * (k.damage - s.damage), 2) + pow(100 * (k.rof - s.rof), 2) + pow((k.cpu - s.cpu) / 5, 2), 6),
                        s.row_id
           ) AS place
    FROM ${kit_items} k JOIN ${current_singles} s USING (market_id, category)
    WHERE k.item_id <> s.item_id
    QUALIFY place <= 5
)
SELECT row_id, owner_id, count(place)::INT AS comparable_count, arg_min(c.item_id, place) AS nearest_item_id,
       median(c.price) AS market_value
FROM ${kit_items} LEFT JOIN comparables c USING (row_id)
GROUP BY ALL
