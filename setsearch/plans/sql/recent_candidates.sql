-- The offers within each tier's limits in the last two pools, searched for the tier's floor.
SELECT * FROM ${floor_candidates} WHERE recency <= 2
