WITH opened AS MATERIALIZED (
    SELECT category, taken_at::DATE AS fetch_date, unnest(json_extract(body, '$[*]')) AS e
    FROM ${attempts}
    WHERE elements IS NOT NULL
), objects AS (
    SELECT category, fetch_date, '' AS prefix, e FROM opened
    UNION ALL
    SELECT category, fetch_date, 'attributes.', json_extract(e, '$.attributes') FROM opened
), fields AS (
    SELECT category, fetch_date, prefix, unnest(map_entries(json_transform(e, '"MAP(VARCHAR, VARCHAR)"'))) AS field
    FROM objects
), days AS (
    SELECT category, fetch_date, count(*) AS element_count FROM opened GROUP BY ALL
)
SELECT category, fetch_date, prefix || field.key AS path, count(*) AS present_count,
       count(*) - count(field.value) AS null_count, max(element_count) - count(*) AS missing_count,
       path IN ('id', 'type_id', 'module_name', 'static', 'price_prediction', 'price_prediction_date', 'attributes',
                'contract', 'attributes.50', 'attributes.64', 'attributes.204', 'attributes.100004') AS known
FROM fields JOIN days USING (category, fetch_date)
GROUP BY category, fetch_date, path
