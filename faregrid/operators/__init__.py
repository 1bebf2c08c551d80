"""DataFrame-to-DataFrame operators: window selection, summaries, upsert, usage, quality checks."""
