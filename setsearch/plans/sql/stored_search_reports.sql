WITH stored AS (
    SELECT * FROM ${sets:distinct_search_candidates}
), reports AS (
    SELECT search_id, unnest([1, 2, 3]) AS report_no, score_floor + unnest([0e0, 50e0, 100e0]) AS target
    FROM ${distinct_searches}
    WHERE owner_id IS NULL
    UNION ALL
    SELECT search_id, 1, max(score) FILTER (total_price = 0)
    FROM ${distinct_searches} LEFT JOIN stored USING (search_id)
    WHERE owner_id IS NOT NULL
    GROUP BY search_id
)
SELECT search_id, report_no, target, count(score) AS stored_sets, count(*) FILTER (score >= target) AS target_sets,
       arg_min(members, set_rank) FILTER (score >= target) AS members,
       arg_min(score, set_rank) FILTER (score >= target) AS score,
       min(total_price) FILTER (score >= target) AS total_price,
       max(total_price) FILTER (score >= target AND place <= 5000) AS highest_price
FROM (
    SELECT *, count(*) FILTER (score >= target) OVER (PARTITION BY search_id, report_no ORDER BY set_rank) AS place
    FROM reports LEFT JOIN stored USING (search_id)
)
GROUP BY search_id, report_no, target
