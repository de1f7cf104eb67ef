SELECT * FROM ${resume_set_backfill}
