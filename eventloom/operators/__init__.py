"""General DataFrame operators: latest-per-key, upserts, marks, checks, diffs."""
