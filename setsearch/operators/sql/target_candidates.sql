-- The offers within each tier's limits, searched for the tier's target.
SELECT * REPLACE (target_score AS min_score) FROM ${floor_candidates}
