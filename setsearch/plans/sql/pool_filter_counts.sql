WITH counts AS (
    SELECT market_id, category, taken_at, tier_name, set_size, count(*) AS line_count,
           count(*) FILTER (is_offer) AS offer_count,
           count(*) FILTER (is_offer AND dps >= min_dps) AS after_dps,
           count(*) FILTER (is_offer AND dps >= min_dps AND price <= max_price) AS after_price
    FROM (SELECT DISTINCT *, row_id IN (SELECT row_id FROM ${offers}) AS is_offer FROM listings)
    JOIN tiers USING (category)
    GROUP BY ALL
)
SELECT * EXCLUDE (set_size),
       round(list_product([(after_price - i) / (i + 1) FOR i IN range(set_size)]))::BIGINT AS candidate_sets
FROM counts
