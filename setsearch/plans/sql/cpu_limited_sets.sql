SELECT t.market_id, t.tier_name, cpu_limit, count(score) AS set_count, arg_min(members, set_rank) AS members,
       arg_min(score, set_rank) AS score, arg_min(s.total_cpu, set_rank) AS total_cpu, min(total_price) AS total_price
FROM (SELECT *, unnest([90, 110, 130, 150]) AS cpu_limit FROM ${current_tiers}) t
LEFT JOIN ${sets:current_candidates} s
       ON s.market_id = t.market_id AND s.tier_name = t.tier_name AND round(s.total_cpu, 6) <= cpu_limit
GROUP BY ALL
