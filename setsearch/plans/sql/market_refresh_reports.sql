SELECT market_id, tier_name, set_rank, workbook, set_size || ' Set: DPS ' || target_score AS title, members, score,
       total_cpu, contracts, total_price, format('{:,}', total_price) AS price_text,
       strftime(taken_at, '[%d.%m.%y] Time - %H_%M_%S') AS refresh_label
FROM ${sets:scenario_candidates} JOIN tiers USING (tier_name) JOIN categories USING (category)
WHERE plex_rate = 5100000 AND set_rank <= 5000
