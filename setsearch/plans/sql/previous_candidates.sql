-- The offers within each tier's limits in the pools before the current ones, searched for the tier's target.
SELECT * FROM ${target_candidates} WHERE recency = 2
