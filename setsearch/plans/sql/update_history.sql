SELECT tier_name, count(*) AS pool_count, count(*) FILTER (from_feed) AS feed_pools, min(taken_at) AS first_at,
       max(taken_at) AS last_at, sum(stored_sets)::BIGINT AS stored_sets
FROM ${report_history_upkeep}
GROUP BY ALL
