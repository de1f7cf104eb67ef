WITH sheets AS (
    SELECT owner_id, category, count(*) FILTER (status = 'required') AS required_count,
           count(*) FILTER (status = 'optional') AS optional_count,
           count(*) FILTER (status NOT IN ('required', 'optional')) AS dropped_count
    FROM ${parse_inventory}
    GROUP BY ALL
)
SELECT *,
       CASE WHEN required_count >= 4 THEN (required_count = 4)::INT
            ELSE round(list_product([(optional_count - i) / (i + 1) FOR i IN range(4 - required_count)]))
       END::BIGINT AS candidate_sets,
       CASE WHEN category NOT IN (SELECT category FROM inventory_limits) THEN 'no_limits'
            WHEN required_count > 4 THEN 'too_many_required'
            WHEN candidate_sets = 0 THEN 'too_few_items'
            ELSE 'ok'
       END AS status
FROM sheets
