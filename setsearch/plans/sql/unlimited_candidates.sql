-- All current offers, searched for every set size of their category and for its lowest floor.
SELECT * REPLACE (score_floor AS min_score) FROM ${open_candidates}
