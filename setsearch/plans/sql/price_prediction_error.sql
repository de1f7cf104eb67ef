WITH guesses AS (
    SELECT *, taken_at::DATE AS fetch_date,
           CASE WHEN regexp_full_match(guess_date, '\d{4}-\d\d-\d\d') THEN fetch_date - try_cast(guess_date AS DATE) END AS age
    FROM ${feed_listings}
    WHERE NOT multi_item AND price > 0 AND guess > 0
)
SELECT category, fetch_date, CASE WHEN age >= 0 THEN age ELSE -1 END::INT AS guess_age_days, count(*) AS listing_count,
       avg(abs(ln(price / guess))) AS mean_abs_log_error, median(price / guess) AS median_ratio,
       count(*) FILTER (2 * price < guess) AS under_half
FROM guesses
GROUP BY ALL
