"""Load landed trips into the fact table and refresh the stored summaries."""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.functions.trips import pickup_in_window
from faregrid.operators import summaries as A
from faregrid.operators.totals import Totals
from faregrid.operators.upsert import upsert
from faregrid.operators.window import trips_in_window, with_duration
from faregrid.schemas import SPECS_BY_NAME, SUMMARY_SPECS, SummarySpec
from faregrid.session import materialize
from faregrid.sources import loads, tables
from faregrid.sources.landing import read_files, read_years
from faregrid.sources.versions import OutdatedVersionError

#: Summaries whose key holds no pick-up time, so a window may cover part of a
#: group; only these can be recomputed over whole groups.
WHOLE_GROUP_SUMMARIES = ("total_fare_per_vendor_month", "cost_per_mile_month", "avg_speed_per_zone_pair")


def _year(value) -> int:
    if isinstance(value, bool) or not isinstance(value, int):
        raise TypeError(f"a year must be an int, not {value!r}")
    return value


def _day(value) -> dt.date:
    if isinstance(value, dt.datetime) or not isinstance(value, dt.date):
        raise TypeError(f"a window bound must be a datetime.date, not {value!r}")
    return value


#: How a load treats what the fact table already has of its years.
MODES = ("append", "replace", "new")


def ingest(spark: SparkSession, root: str, db: str, first_year: int, last_year: int, mode: str = "append",
           changed_layouts: bool = False) -> None:
    """Load landed years ``first_year..last_year`` into the fact table with their ``tripDuration``.

    All years are read as one DataFrame and written in one job, or with
    ``mode="replace"`` in one for each year. ``mode="new"`` appends just the files
    that no load has read before, so it can be repeated while files keep arriving,
    also after a load that stopped part way. A missing year folder fails the
    read, before anything is written; ``first_year > last_year`` writes nothing.
    ``changed_layouts`` takes files whose columns differ from the declared ones.
    """
    first_year, last_year = _year(first_year), _year(last_year)
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}, not {mode!r}")
    tables.create_namespace(spark, db)
    tables.create_fact(spark, db)
    raw = read_years(spark, root, first_year, last_year)
    if raw is None:
        return
    loads.finish(spark, db)
    landed = sorted(raw.inputFiles())
    rows = read_files(spark, root, landed, changed_layouts) if changed_layouts and landed else raw
    if mode != "new":
        tables.write_trips(spark, with_duration(rows), db, mode=mode, years=list(range(first_year, last_year + 1)))
        loads.record(spark, db, landed)
        return
    while new := sorted(set(landed) - loads.loaded_files(spark, db)):
        if new != landed:
            rows = read_files(spark, root, new, changed_layouts)
        if loads.append(spark, db, with_duration(rows), new):
            return


def window_candidates(spec: SummarySpec, start: dt.date, end: dt.date) -> Column | None:
    """Predicate on a stored summary row that is false where the row cannot match a window's source.

    A key holding the pick-up day or hour confines the window's source rows to
    the window, so stored rows outside it are passed through by the upsert
    without being shuffled.
    """
    if "trip_date" in spec.keys:
        return F.col("trip_date").between(F.lit(start), F.lit(end))
    if "trip_hour" in spec.keys:
        return pickup_in_window(start, end, "trip_hour")
    return None


def summary_source(name: str, trips: DataFrame, start: dt.date, end: dt.date, *, full_groups: bool = False,
                   true_units: bool = False, prune: bool = False,
                   prune_margin: tuple[int, int] = (0, 0)) -> DataFrame:
    """The rows a refresh of ``name`` upserts for the window."""
    window = trips_in_window(trips, start, end, prune=prune, prune_margin=prune_margin)
    if full_groups and name in WHOLE_GROUP_SUMMARIES:
        return A.full_groups(name, trips, window, true_units=true_units)
    return A.summarize(name, window, true_units=true_units)


def refresh_summary(spark: SparkSession, db: str, name: str, trips: DataFrame, start: dt.date, end: dt.date, *,
                    table: str | None = None, null_safe: bool = False, full_groups: bool = False,
                    true_units: bool = False, prune: bool = False, prune_margin: tuple[int, int] = (0, 0),
                    source: DataFrame | None = None) -> None:
    """Recompute summary ``name`` over the window and upsert it into its stored table.

    ``source`` may hold the window's rows of the summary, if they are known already. ``table`` names the stored table (default: the summary's own name); a
    missing table is created holding the window's rows. A window with
    ``start > end`` changes nothing.
    """
    if _day(start) > _day(end):
        return
    spec = SPECS_BY_NAME[name]
    table = table or name
    if source is None:
        source = summary_source(name, trips, start, end, full_groups=full_groups, true_units=true_units, prune=prune,
                                prune_margin=prune_margin)
    if not tables.table_exists(spark, db, table):
        # Upserting into an empty table yields the source itself.
        tables.create_summary(spark, db, spec, table, initial=source)
        return
    candidates = None if (full_groups and name in WHOLE_GROUP_SUMMARIES) else window_candidates(spec, start, end)
    upsert_stored(spark, db, table, spec, source, null_safe=null_safe, candidates=candidates)


def upsert_stored(spark: SparkSession, db: str, table: str, spec: SummarySpec, source: DataFrame, *,
                  null_safe: bool = False, candidates: Column | None = None) -> tuple[str, list | None] | None:
    """Upsert ``source`` into the stored summary ``table`` and switch the table to the result.

    The source is computed once (the upsert reads it twice; materializing it
    also keeps Catalyst from moving the anti-join below the aggregation onto
    raw trip rows). A table stored by month reads, merges and rewrites only
    the months the source holds. If another writer replaces the same rows at
    the same time, the source is merged again into what that one stored. Returns the snapshot folder written and the
    months it serves (``None`` for a whole table), or ``None`` if the source
    is empty and nothing changed.
    """
    source = materialize(source)
    if source.isEmpty():
        return None
    months = [r[0] for r in source.select(tables.month_of(spec)).distinct().collect()] if spec.time_key else None
    while True:
        seen = tables.current_version(spark, db, table)
        merged = upsert(tables.read_version(spark, seen, spec, months), source, spec.keys, spec.measures, null_safe=null_safe,
                        candidates=candidates, validate=False)
        try:
            if spec.time_key:
                return tables.replace_months(spark, db, table, merged, spec, months, seen)
            return tables.replace_summary(spark, db, table, merged, spec, seen), None
        except OutdatedVersionError:  # another refresh has stored its rows meanwhile: merge into those
            continue


def refresh(spark: SparkSession, db: str, start: dt.date, end: dt.date, *, trips: DataFrame | None = None,
            names: tuple[str, ...] | None = None, targets: dict[str, str] | None = None, null_safe: bool = False,
            full_groups: bool = False, true_units: bool = False, prune: bool = False,
            prune_margin: tuple[int, int] = (0, 0), parallelism: int = 4) -> None:
    """Refresh the summaries (all nine by default) for the window ``start..end``.

    ``trips`` defaults to the fact table of ``db``; ``targets`` maps a summary
    name to the stored table it is upserted into. The window's trips are read
    twice, however many summaries are refreshed: they follow from two sets of
    totals (:mod:`faregrid.operators.totals`). Only summaries recomputed over
    whole groups read trips of their own. The summaries are independent tables,
    so up to ``parallelism`` of them are refreshed at once as concurrent Spark
    jobs, which fills task slots that one job's small stages leave idle. If any
    fails, the others still complete and the first error is raised afterwards.
    """
    if _day(start) > _day(end):
        return
    unknown = set(names or ()) - set(SPECS_BY_NAME)
    if unknown:
        raise ValueError(f"unknown summaries: {sorted(unknown)}")
    all_trips = trips if trips is not None else tables.read_fact(spark, db)
    selected = [spec.name for spec in SUMMARY_SPECS if names is None or spec.name in names]
    shared = tuple(name for name in selected if not (full_groups and name in WHOLE_GROUP_SUMMARIES))
    totals = Totals.of(trips_in_window(all_trips, start, end, prune=prune, prune_margin=prune_margin), shared, true_units)

    def run(name: str) -> None:
        refresh_summary(spark, db, name, all_trips, start, end, table=(targets or {}).get(name),
                        null_safe=null_safe, full_groups=full_groups, true_units=true_units, prune=prune,
                        prune_margin=prune_margin, source=totals.summary(name) if name in shared else None)

    each_summary(run, selected, parallelism)


def each_summary(run: Callable[[str], None], names: list[str], parallelism: int) -> None:
    """Run for each name, several at once; all complete before the first error is raised."""
    with ThreadPoolExecutor(max_workers=max(1, parallelism)) as pool:
        futures = [pool.submit(run, name) for name in names]
    errors = [f.exception() for f in futures if f.exception() is not None]
    if errors:
        raise errors[0]


def replace_groups(spark: SparkSession, db: str, table: str, spec: SummarySpec, keys: DataFrame, fresh: DataFrame) -> None:
    """Make ``fresh`` the only rows that the stored summary ``table`` has for ``keys``; NULL equals NULL.

    A key without a fresh row loses its stored rows, repeated ones included. All other rows stay as they are. A table stored
    by month reads and rewrites only the months of ``keys``. As in :func:`upsert_stored`, rows that another writer stores
    meanwhile are kept. ``fresh`` has rows of ``keys`` only, so an empty table takes them without computing the keys.
    """
    seen = tables.current_version(spark, db, table)
    if tables.read_version(spark, seen, spec).isEmpty():
        try:
            if spec.time_key:
                tables.replace_months(spark, db, table, fresh, spec, seen=seen)
            else:
                tables.replace_summary(spark, db, table, fresh, spec, seen)
            return
        except OutdatedVersionError:  # no longer empty
            pass
    keys = materialize(keys.select(*spec.keys).distinct())
    if keys.isEmpty():
        return
    months = [r[0] for r in keys.select(tables.month_of(spec)).distinct().collect()] if spec.time_key else None
    replaced, names = A.renamed_keys(keys, spec.keys, "_replaced_")
    while True:
        seen = tables.current_version(spark, db, table)
        stored = tables.read_version(spark, seen, spec, months)
        kept = stored.join(replaced, A.key_match(stored, replaced, spec.keys, names, null_safe=True), "left_anti")
        try:
            if spec.time_key:
                tables.replace_months(spark, db, table, kept.unionByName(fresh), spec, months, seen)
            else:
                tables.replace_summary(spark, db, table, kept.unionByName(fresh), spec, seen)
            return
        except OutdatedVersionError:
            continue


def daily_load(spark: SparkSession, root: str, db: str, first_year: int, last_year: int, start: dt.date,
               end: dt.date, mode: str = "append", changed_layouts: bool = False, **refresh_options) -> None:
    """Load the landed years, then refresh the summaries for the window if the load succeeded.

    Missing summary tables are created by the refresh.
    """
    _day(start), _day(end)
    ingest(spark, root, db, first_year, last_year, mode=mode, changed_layouts=changed_layouts)
    refresh(spark, db, start, end, **refresh_options)
