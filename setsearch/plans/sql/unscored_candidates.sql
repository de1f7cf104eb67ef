-- The current offers within each tier's limits, for any score.
SELECT * REPLACE ('-infinity'::DOUBLE AS min_score) FROM ${current_candidates}
