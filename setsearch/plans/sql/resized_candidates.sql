-- The current offers within each tier's limits, searched for sets of three, four and five.
SELECT * REPLACE (struct_pack(market_id, tier_name, set_size) AS search)
FROM (SELECT * EXCLUDE (set_size), unnest([3, 4, 5]) AS set_size FROM ${current_candidates})
