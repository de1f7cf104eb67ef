WITH sets AS (
    SELECT set_id, count(*) AS size, 8000 * base_damage / base_cycle AS empty_value FROM ${saved_members} GROUP BY ALL
), subsets AS (
    SELECT *, unnest(range(1 << size)) AS mask FROM sets
), effects AS (
    SELECT set_id, mask,
           (1 + (damage - 1) * exp(-pow((row_number() OVER (subset ORDER BY damage DESC) - 1) / 2.67e0, 2)))
           / (1 - (1 - rof) * exp(-pow(row_number() OVER (subset ORDER BY rof) / 2.67e0, 2))) AS effect
    FROM subsets JOIN ${saved_members} USING (set_id)
    WHERE mask & (1 << (slot - 1)) > 0
    WINDOW subset AS (PARTITION BY set_id, mask)
), worths AS MATERIALIZED (
    SELECT set_id, size, mask, empty_value * coalesce(product(effect), 1) AS worth
    FROM subsets LEFT JOIN effects USING (set_id, mask)
    GROUP BY set_id, size, mask, empty_value
), gains AS (
    SELECT m.set_id, slot, item_id, bit_count(b.mask) AS added_as, avg(b.worth - a.worth) AS gain
    FROM ${saved_members} m
    JOIN worths a ON a.set_id = m.set_id AND a.mask & (1 << (slot - 1)) = 0
    JOIN worths b ON b.set_id = m.set_id AND b.mask = a.mask + (1 << (slot - 1))
    GROUP BY ALL
)
SELECT set_id, slot, item_id, arg_max(gain, added_as) AS loss_if_removed, avg(gain) AS fair_share FROM gains GROUP BY ALL
