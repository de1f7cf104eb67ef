WITH parsed AS (
    SELECT row_id, owner_id, category, item_id, required,
           try_cast(regexp_extract(COLUMNS(['cpu', 'damage', 'rof']), '^([+-]?[0-9]+(\.[0-9]+)?)( |$)', 1) AS DOUBLE) AS '\0',
           price * CASE WHEN unit LIKE '%billion%' THEN 1e9
                        WHEN unit LIKE '%million%' THEN 1e6
                        WHEN unit LIKE '%plex%' OR unit IS NULL THEN 5100000
                        ELSE 1
                   END AS isk
    FROM (SELECT DISTINCT * FROM inventory_lines)
), checked AS (
    SELECT *, CASE WHEN isk BETWEEN -1e15 AND 1e15 THEN try_cast(trunc(isk) AS BIGINT) END AS price,
           CASE WHEN required IS NULL OR required NOT IN ('TRUE', 'FALSE') THEN 'unflagged'
                WHEN coalesce(item_id, '') = '' OR damage IS NULL OR rof IS NULL OR price IS NULL THEN 'invalid'
           END AS fault
    FROM parsed
)
SELECT row_id, owner_id, category, item_id, cpu, damage, rof, price,
       CASE WHEN fault IS NOT NULL THEN fault
            WHEN row_id > min(row_id) OVER (PARTITION BY owner_id, category, item_id, fault) THEN 'repeat'
            WHEN required = 'TRUE' THEN 'required'
            ELSE 'optional'
       END AS status
FROM checked
