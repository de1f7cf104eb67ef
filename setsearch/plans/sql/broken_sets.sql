-- The saved sets with a member that is no longer on sale.
SELECT set_id, market_id, category, score AS saved_score, list(item_id) AS item_ids, count(*)::INT AS set_size,
       count(o.row_id)::INT AS kept_count, (count(*) - count(o.row_id))::INT AS lost_count
FROM ${saved_members}
JOIN ${saved_set_scores} USING (set_id)
LEFT JOIN (SELECT * FROM ${offers} WHERE recency = 1) o USING (market_id, category, item_id)
GROUP BY ALL
HAVING lost_count > 0
