SELECT market_id, tier_name, taken_at, least(set_count, 5000) AS set_count, members, score, total_price
FROM ${plex_rate_scenarios} JOIN tiers USING (tier_name) JOIN ${used_bodies} USING (market_id, category)
WHERE plex_rate = 5100000 AND is_latest
