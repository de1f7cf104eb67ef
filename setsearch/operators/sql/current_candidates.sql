-- The same, in the current pools only.
SELECT * FROM ${target_candidates} WHERE recency = 1
