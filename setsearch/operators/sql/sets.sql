-- Every set of each search that holds all required items and reaches min_score, numbered in report order.
-- The input has a row per search and item: search (a struct), category, set_size, min_score, required, row_id,
-- item_id, damage, rof, cpu, contract_id and contract_price.
WITH RECURSIVE items AS MATERIALIZED (
    SELECT *,
           dense_rank() OVER (ORDER BY search) AS search_no,
           row_number() OVER (PARTITION BY search ORDER BY row_id) AS place,
           set_size - count(*) FILTER (required) OVER (PARTITION BY search) AS free_slots
    FROM ${input}
), grown AS (
    SELECT DISTINCT search_no, category, min_score, set_size AS open_slots, free_slots, 0::BIGINT AS last_place,
           []::BIGINT[] AS places, []::DOUBLE[] AS damages, []::DOUBLE[] AS rofs
    FROM items
    UNION ALL
    SELECT g.search_no, g.category, g.min_score, open_slots - 1, g.free_slots - (NOT required)::INT, place,
           list_append(places, place), list_append(damages, damage), list_append(rofs, rof)
    FROM grown g JOIN items i ON i.search_no = g.search_no AND place > last_place
    WHERE open_slots > 0 AND (required OR g.free_slots > 0)
), scored AS MATERIALIZED (
    SELECT search_no, places, min_score,
           round(8000 * base_damage
                 * list_product([1 + (d - 1) * exp(-pow((i - 1) / 2.67e0, 2)) FOR d, i IN list_reverse_sort(damages)])
                 / (base_cycle * list_product([1 - (1 - r) * exp(-pow(i / 2.67e0, 2)) FOR r, i IN list_sort(rofs)])),
                 6) AS score
    FROM grown JOIN ${bases} USING (category)
    WHERE open_slots = 0 AND free_slots = 0
), shelves AS (
    SELECT search_no, search, list({item_id: item_id, cpu: cpu, id: contract_id, price: contract_price} ORDER BY place) AS shelf
    FROM items
    GROUP BY ALL
), described AS (
    SELECT search_no, search, places, score,
           [m.item_id FOR m IN chosen] AS item_ids,
           list_sum([m.cpu FOR m IN chosen]) AS total_cpu,
           '[''' || array_to_string([m.id FOR m IN chosen], ''', ''') || ''']' AS contracts,
           list_sum([m.price FOR m, i IN chosen IF list_position([o.id FOR o IN chosen], m.id) = i])::BIGINT AS total_price
    FROM (SELECT *, list_select(shelf, places) AS chosen FROM scored JOIN shelves USING (search_no) WHERE score >= min_score)
)
SELECT search.*, item_ids, array_to_string(item_ids, ',') AS members, score, total_cpu, contracts, total_price,
       row_number() OVER (PARTITION BY search_no ORDER BY total_price, score, places)::INT AS set_rank
FROM described
