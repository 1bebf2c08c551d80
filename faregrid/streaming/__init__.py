"""Structured Streaming jobs over the landing folder: continuous load and running counts.

Each job keeps its progress (and, for counts, its running aggregation state)
in a checkpoint folder, so it can be stopped and restarted at any point
without losing or double-counting a landed file.
"""
