"""Command line: ``python -m faregrid {setup,ingest,refresh,daily-load,load-changes,usage-report} ...`` on the current cluster.

Each command runs in a process of its own and finds the tables again by the database's folder (``--location``), or in a
persistent catalog: name its metastore with ``--metastore``, or configure Spark with one.
"""

from __future__ import annotations

import argparse
import datetime as dt
import sys

from pyspark.sql import SparkSession

from faregrid.operators.usage import usage_report
from faregrid.plans import changes, pipeline
from faregrid.session import build_session
from faregrid.sources import tables


def _parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="faregrid", description=__doc__)
    sub = parser.add_subparsers(dest="command", required=True)

    def load_args(p):
        p.add_argument("--root", required=True, help="landing folder holding puYear=Y/puMonth=M folders")
        p.add_argument("--first-year", type=int, required=True)
        p.add_argument("--last-year", type=int, required=True)
        p.add_argument("--mode", choices=pipeline.MODES, default="append",
                       help="add the rows, replace the years, or add just the files that no load has read")
        p.add_argument("--changed-layouts", action="store_true", help="take files whose columns differ from the declared ones")

    def window_args(p):
        p.add_argument("--start", type=dt.date.fromisoformat, required=True, help="first pick-up day, YYYY-MM-DD")
        p.add_argument("--end", type=dt.date.fromisoformat, required=True, help="last pick-up day, YYYY-MM-DD")
        flags = {"null-safe": "match NULL keys to NULL keys, so reruns update instead of adding rows",
                 "full-groups": "recompute fare totals, cost per mile and speeds over whole groups",
                 "true-units": "use the duration as minutes in fare per minute and speed",
                 "prune": "read only the folders of the window's months (drops misfiled trips)"}
        for flag, helps in flags.items():
            p.add_argument(f"--{flag}", action="store_true", help=helps)
        p.add_argument("--prune-margin", type=int, nargs=2, default=(0, 0), metavar=("BEFORE", "AFTER"),
                       help="with --prune, also read this many folder months before and after the window")
        p.add_argument("--parallelism", type=int, default=4, help="summaries refreshed at once (default 4)")

    def session_args(p):
        p.add_argument("--metastore", metavar="URI", help="Hive metastore that keeps the tables, e.g. thrift://host:9083")
        p.add_argument("--checkpoint-dir", help="folder shared by all executors, for intermediate results")
        p.add_argument("--in-memory-catalog", action="store_true",
                       help="run although the tables are forgotten when this process ends")

    def database_args(p):
        p.add_argument("--db", required=True, help="database holding the trip tables")
        p.add_argument("--location", help="the database's folder, where its tables are found again without a catalog")

    p = sub.add_parser("setup", help="create the database with its fact and summary tables, where absent")
    database_args(p)
    session_args(p)
    p = sub.add_parser("usage-report", help="compute units of the job runs with given profile labels")
    p.add_argument("--usage", required=True, help="table of metered usage")
    p.add_argument("--timeline", required=True, help="table of job run periods")
    p.add_argument("--profile", action="append", required=True, help="label to report; may be repeated")
    p.add_argument("--label-key", default="PROFILE", help="run parameter that holds the label")
    p.add_argument("--per-run", action="store_true", help="count usage once a run instead of once a run period")
    p.add_argument("--output", help="folder to write as Parquet; without it the report is printed")
    session_args(p)
    for name, helps in (("ingest", "load landed years into the fact table"),
                        ("refresh", "refresh the nine summaries for a window"),
                        ("daily-load", "load, then refresh"),
                        ("load-changes", "load, then refresh the summary rows whose trips came or went")):
        p = sub.add_parser(name, help=helps)
        database_args(p)
        session_args(p)
        if name != "refresh":
            load_args(p)
        if name in ("refresh", "daily-load"):
            window_args(p)
    return parser


def main(argv: list[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run one command in a session of its own, or in ``spark`` of a running application, whose settings then hold."""
    args = _parser().parse_args(argv)
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = spark or build_session(conf=conf, metastore=args.metastore)
    location = getattr(args, "location", None)
    if spark.conf.get("spark.sql.catalogImplementation") == "in-memory" and not (location or args.in_memory_catalog):
        sys.exit("Spark's catalog is in memory: the next command would not find the tables. Name the database's folder with "
                 "--location or a metastore with --metastore, or pass --in-memory-catalog.")
    if location:
        tables.open_database(spark, args.db, location)
    if args.command == "setup":
        tables.create_namespace(spark, args.db)
        tables.create_fact(spark, args.db)
        tables.create_summaries(spark, args.db)
        return
    if args.command == "usage-report":
        report = usage_report(spark.table(args.usage), spark.table(args.timeline), args.profile, args.label_key, args.per_run)
        if args.output:
            report.write.parquet(args.output)
        else:
            print(report.orderBy(*report.columns).toPandas().to_string(index=False))
        return
    if args.command == "load-changes":
        changes.load_changes(spark, args.root, args.db, args.first_year, args.last_year, mode=args.mode,
                             changed_layouts=args.changed_layouts)
        return
    options = {}
    if args.command != "ingest":
        options = dict(null_safe=args.null_safe, full_groups=args.full_groups, true_units=args.true_units,
                       prune=args.prune, prune_margin=tuple(args.prune_margin), parallelism=args.parallelism)
    if args.command == "ingest":
        pipeline.ingest(spark, args.root, args.db, args.first_year, args.last_year, mode=args.mode, changed_layouts=args.changed_layouts)
    elif args.command == "refresh":
        pipeline.refresh(spark, args.db, args.start, args.end, **options)
    else:
        pipeline.daily_load(spark, args.root, args.db, args.first_year, args.last_year, args.start, args.end,
                            mode=args.mode, changed_layouts=args.changed_layouts, **options)


if __name__ == "__main__":
    main()
