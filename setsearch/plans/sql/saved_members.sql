-- The members of the saved sets that can be scored.
SELECT * FROM ${saved_entries} JOIN ${saved_statuses} USING (set_id) WHERE status = 'ok'
