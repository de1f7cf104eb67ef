"""Input tables, the listing feed, and job output tables."""
