WITH lines AS (
    SELECT *, count(*) AS copies,
           row_id IN (SELECT row_id FROM ${usable_rows}) AS usable,
           row_id IN (SELECT row_id FROM ${offers}) AS is_offer
    FROM listings
    GROUP BY ALL
)
SELECT market_id, category, taken_at::DATE AS listed_on, count(*) AS line_count,
       (sum(copies) - count(*))::BIGINT AS redelivered,
       count(*) FILTER (NOT usable) AS unusable,
       count(*) FILTER (usable AND NOT is_offer) AS repeated_items,
       count(*) FILTER (usable AND abs(dps - 100 * (damage / nullif(rof, 0) - 1)) > 0.1e0) AS dps_mismatches,
       count(*) FILTER (price = 0) AS zero_prices
FROM lines
GROUP BY ALL
