-- The candidates of the requests without an owner.
SELECT *, struct_pack(request_id, taken_at) AS search, greatest(score_floor, target_score) AS min_score, false AS required
FROM ${request_offers}
WHERE owner_id IS NULL AND score_floor IS NOT NULL
