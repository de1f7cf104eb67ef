SELECT market_id, tier_name, plex_rate, count(score) AS set_count, arg_min(members, set_rank) AS members,
       arg_min(score, set_rank) AS score, min(total_price) AS total_price
FROM (SELECT *, unnest([4000000, 5100000, 6500000])::BIGINT AS plex_rate FROM ${used_bodies} WHERE is_latest)
JOIN tiers USING (category)
LEFT JOIN ${sets:scenario_candidates} USING (market_id, tier_name, plex_rate)
GROUP BY ALL
