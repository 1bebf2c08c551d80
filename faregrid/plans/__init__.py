"""End-to-end jobs: loading trips, refreshing summaries, and runnable jobs over a data folder."""
