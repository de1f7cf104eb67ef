WITH days AS (
    SELECT category, taken_at::DATE AS listed_on,
           coalesce(list_max([band FOR band IN [23, 25, 27, 29, 31] IF dps >= band]), 0) AS dps_band,
           count(*) AS offer_count, count(DISTINCT market_id) AS market_count, min(price) AS lowest_price,
           median(price) AS median_price
    FROM ${offers}
    WHERE closes_day AND NOT multi_item AND price > 0
    GROUP BY 1, 2, 3
)
SELECT *, 100 * median_price / arg_min(median_price, listed_on) OVER (PARTITION BY category, dps_band) AS price_index FROM days
