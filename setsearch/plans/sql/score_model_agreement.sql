WITH on_sale AS MATERIALIZED (
    SELECT * FROM ${offers} WHERE recency = 1
), sets AS (
    SELECT market_id, category, list_reverse_sort([a.damage, b.damage, c.damage, d.damage]) AS damages,
           list_sort([a.rof, b.rof, c.rof, d.rof]) AS rofs
    FROM on_sale a
    JOIN on_sale b USING (market_id, category)
    JOIN on_sale c USING (market_id, category)
    JOIN on_sale d USING (market_id, category)
    WHERE a.row_id < b.row_id AND b.row_id < c.row_id AND c.row_id < d.row_id
), tested AS (
    SELECT market_id, category,
           round(8000 * base_damage * list_product([1 + (d - 1) * exp(-pow((i - 1) / 2.67e0, 2)) FOR d, i IN damages])
                 / (base_cycle * list_product([1 - (1 - r) * exp(-pow(i / 2.67e0, 2)) FOR r, i IN rofs])), 6)
               >= score_floor AS stacked,
           round(list_sum([d * [1, 0.869e0, 0.571e0, 0.283e0][i] FOR d, i IN damages]), 6) >= min_damage
           AND round(list_sum([100 * (1 - r) * [1, 0.869e0, 0.571e0, 0.283e0][i] FOR r, i IN rofs]), 6) >= min_rof AS additive
    FROM ${pools}
    JOIN ${floors} USING (category)
    JOIN inventory_limits USING (category)
    JOIN ${bases} USING (category)
    LEFT JOIN sets USING (market_id, category)
    WHERE recency = 1 AND set_size = 4
)
SELECT market_id, category,
       count(*) FILTER (stacked AND additive) AS both_pass, count(*) FILTER (stacked AND NOT additive) AS stacked_only,
       count(*) FILTER (NOT stacked AND additive) AS additive_only, count(*) FILTER (NOT stacked AND NOT additive) AS neither_pass
FROM tested
GROUP BY ALL
