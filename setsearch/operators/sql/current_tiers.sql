-- Every current pool with every tier of its category.
SELECT * FROM ${pools} JOIN tiers USING (category) WHERE recency = 1
