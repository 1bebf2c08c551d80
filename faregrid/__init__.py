"""faregrid: batch and streaming analytics over taxi-trip records on Apache Spark.

The library loads landed trip files into a partitioned fact table, computes
nine summaries of demand, fares, tipping and speed over any date window,
keeps stored summaries current with keyed upserts, checks data quality
(misfiled and repeated trips), and reports compute usage by job profile.

Everything is expressed with the DataFrame API so that Catalyst can push
filters into the Parquet scans, prune columns and plan the shuffles.

Where to start:

* ``faregrid.plans.pipeline``: ``ingest``, ``refresh`` and ``daily_load``;
* ``faregrid.operators``: the summaries, ``upsert``, the usage report and quality checks as
  DataFrame-to-DataFrame functions;
* ``faregrid.streaming``: continuous load and running counts;
* ``python -m faregrid --help``: the same jobs from a scheduler.
"""

__version__ = "0.1.0"
