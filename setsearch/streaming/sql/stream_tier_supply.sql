SELECT market_id, tier_name, time_bucket(INTERVAL 6 HOURS, taken_at) - to_hours(hours_back) AS window_start,
       count(DISTINCT item_id) AS item_count, count(DISTINCT taken_at) AS pool_count, min(price) AS lowest_price,
       max(dps) AS best_dps
FROM (SELECT *, unnest([0, 6, 12, 18]) AS hours_back FROM ${usable_rows}) JOIN tiers USING (category)
WHERE dps >= min_dps AND price <= max_price
GROUP BY ALL
