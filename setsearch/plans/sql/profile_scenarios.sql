WITH lacking AS (
    SELECT category, missing.factor_name,
           coalesce(product(other.factor) FILTER (other.kind = 'damage'), 1) AS base_damage,
           coalesce(product(other.factor) FILTER (other.kind = 'rof'), 1) AS base_cycle
    FROM profile_factors missing JOIN profile_factors other USING (category)
    WHERE other.factor_name <> missing.factor_name
    GROUP BY ALL
), gains AS (
    SELECT market_id, tier_name, set_rank, members, score AS usual_score, total_price, list(row_id ORDER BY row_id) AS row_ids,
           list_product([1 + (d - 1) * exp(-pow((i - 1) / 2.67e0, 2)) FOR d, i IN list(damage ORDER BY damage DESC)])
           / list_product([1 - (1 - r) * exp(-pow(i / 2.67e0, 2)) FOR r, i IN list(rof ORDER BY rof)]) AS gain
    FROM (SELECT *, unnest(item_ids) AS item_id FROM ${sets:unscored_candidates})
    JOIN ${offers} USING (market_id, category, taken_at, item_id)
    GROUP BY market_id, tier_name, set_rank, members, score, total_price
), rescored AS (
    SELECT *, round(8000 * base_damage * gain / base_cycle, 6) AS score
    FROM ${current_tiers} JOIN lacking USING (category) LEFT JOIN gains USING (market_id, tier_name)
), chosen AS (
    SELECT market_id, tier_name, factor_name, count(*) FILTER (score >= target_score) AS set_count,
           first({members: members, score: score, price: total_price}
                 ORDER BY least(score, target_score) DESC, total_price, score, row_ids) AS new,
           first({members: members, score: usual_score, price: total_price, new_score: score} ORDER BY set_rank)
           FILTER (usual_score >= target_score) AS usual
    FROM rescored
    GROUP BY ALL
)
SELECT market_id, tier_name, factor_name, set_count, new.members, new.score, new.price AS total_price,
       usual.members AS usual_members, usual.score AS usual_score, usual.price AS usual_price,
       usual.new_score AS usual_new_score, new.price - usual.price AS price_change
FROM chosen
