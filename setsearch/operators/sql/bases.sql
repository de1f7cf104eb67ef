-- Each category's base damage and base cycle.
SELECT category,
       product(factor ORDER BY factor_name) FILTER (kind = 'damage') AS base_damage,
       product(factor ORDER BY factor_name) FILTER (kind = 'rof') AS base_cycle
FROM profile_factors
GROUP BY category
