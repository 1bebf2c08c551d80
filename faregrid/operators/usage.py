"""Compute-usage report: units used by job runs carrying a given profile label.

Usage records name the run they were metered for; the run timeline holds one
row per run and clock hour it touched, with the run's parameters in a map.
"""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from faregrid.functions import minutes_between

REPORT_COLUMNS = ["sku_name", "billing_origin_product", "usage_date", "DBUs", "elapsed_run_minutes"]
DBU_TYPE = T.DecimalType(28, 6)


def run_label(timeline: DataFrame, label_key: str = "PROFILE", column: str = "job_parameters") -> Column:
    """The run parameter ``label_key`` as text.

    Accepts both a map of ``struct<value: string>`` and a map of plain strings;
    a missing key or a NULL map gives NULL.
    """
    value_type = timeline.schema[column].dataType.valueType
    value = F.col(column).getItem(label_key)
    if isinstance(value_type, T.StructType):
        value = value.getField("value")
    return value.cast("string")


def run_periods(timeline: DataFrame, label_key: str = "PROFILE") -> DataFrame:
    """One row per timeline row: ``run_id``, whole ``elapsed_run_minutes`` and the run's label ``run_name``."""
    return timeline.select(
        F.col("run_id"),
        minutes_between("period_start_time", "period_end_time").alias("elapsed_run_minutes"),
        run_label(timeline, label_key).alias("run_name"),
    )


def whole_runs(timeline: DataFrame, profiles: list[str], label_key: str = "PROFILE") -> DataFrame:
    """One row per qualifying run: earliest start to latest end, in whole minutes.

    A run qualifies when any of its rows carries a listed label.
    """
    labelled = timeline.select("run_id", "period_start_time", "period_end_time",
                               run_label(timeline, label_key).isin(list(profiles)).alias("qualifies"))
    runs = labelled.groupBy("run_id").agg(
        F.min("period_start_time").alias("period_start_time"),
        F.max("period_end_time").alias("period_end_time"),
        F.bool_or("qualifies").alias("qualifies"),
    )
    return runs.where(F.coalesce(F.col("qualifies"), F.lit(False))).select(
        "run_id", minutes_between("period_start_time", "period_end_time").alias("elapsed_run_minutes"))


def usage_by_run(usage: DataFrame, periods: DataFrame) -> DataFrame:
    """Each usage record paired with every period row of the run it names.

    An inner equi-join of ``usage_metadata.job_run_id`` with ``periods.run_id``
    (both text): usage without a run id or with an unknown one drops out, and a
    run with several periods fans out to one pair per period. ``periods`` needs
    ``run_id``; its other columns are carried along.
    """
    runs = periods.withColumnRenamed("run_id", "_period_run_id")
    paired = usage.join(runs, usage["usage_metadata"].getField("job_run_id") == runs["_period_run_id"])
    return paired.withColumnRenamed("_period_run_id", "run_id")


def usage_report(usage: DataFrame, timeline: DataFrame, profiles: list[str] | tuple[str, ...] = ("batch_aggr",),
                 label_key: str = "PROFILE", per_run: bool = False) -> DataFrame:
    """``DBUs`` per SKU, product, usage day and run-period length, for runs labelled with ``profiles``.

    Labels compare exactly. Usage pairs with every qualifying timeline row of
    its run, so a run with several periods counts its usage once per period,
    and runs of equal length share rows; usage without a known run drops out.
    ``per_run=True`` first collapses each run to its whole elapsed time, so
    each usage record counts once. ``record_type`` is ignored: retractions
    subtract.
    """
    if per_run:
        periods = whole_runs(timeline, list(profiles), label_key)
    else:
        periods = (run_periods(timeline, label_key).where(F.col("run_name").isin(list(profiles)))
                   .select("run_id", "elapsed_run_minutes"))
    return _units_by(usage, periods, "elapsed_run_minutes").select(*REPORT_COLUMNS)


def _units_by(usage: DataFrame, periods: DataFrame, column: str) -> DataFrame:
    """``DBUs`` per SKU, product, usage day and ``column`` of the run periods that usage pairs with.

    Usage is summed per run and day and equal periods of a run are counted
    before the join, so a run with many periods or much usage meets as few
    rows; sums distribute over the pairing, so the result is exact.
    """
    keys = ["sku_name", "billing_origin_product", "usage_date"]
    used = (usage.select(*keys, F.col("usage_metadata").getField("job_run_id").alias("run_id"), "usage_quantity")
            .where(F.col("run_id").isNotNull()).groupBy(*keys, "run_id").agg(F.sum("usage_quantity").alias("units")))
    counted = periods.groupBy("run_id", column).agg(F.count(F.lit(1)).cast("decimal(9,0)").alias("times"))
    units = F.sum(F.col("units") * F.col("times")).cast(DBU_TYPE).alias("DBUs")
    return used.join(counted, "run_id").groupBy(*keys, column).agg(units)


def usage_by_profile(usage: DataFrame, timeline: DataFrame, label_key: str = "PROFILE") -> DataFrame:
    """``DBUs`` per run label (``run_name``), SKU, product and usage day, over every labelled or unlabelled run.

    Pairing follows :func:`usage_report`: usage counts once per period of its
    run, and usage without a known run drops out. Labels are kept exactly as
    stored; runs without the label (missing key or NULL map) form the NULL
    group.
    """
    periods = run_periods(timeline, label_key).select("run_id", "run_name")
    return _units_by(usage, periods, "run_name").select("run_name", "sku_name", "billing_origin_product", "usage_date", "DBUs")


def run_costs(usage: DataFrame, timeline: DataFrame) -> DataFrame:
    """Runs, their ``DBUs`` and mean length by the ``profile`` and ``profile_detail`` labels they were started with.

    A run's labels are those of its earliest period (of the smaller labels, if
    several start then) and may be NULL. Its usage counts once, retractions
    subtract, and a run without usage costs 0. Periods without a run id are left out.
    """
    start = F.col("period_start_time")
    labels = [run_label(timeline, "PROFILE").alias("profile"), run_label(timeline, "PROFILE_DTL").alias("profile_detail")]
    runs = timeline.where("run_id IS NOT NULL").groupBy("run_id").agg(
        F.min(F.struct(start.isNull().alias("unknown"), start.alias("start"), *labels)).alias("first"),
        F.min(start).alias("began"), F.max("period_end_time").alias("ended"))
    units = (usage.groupBy(F.col("usage_metadata").getField("job_run_id").alias("run_id"))
             .agg(F.sum("usage_quantity").alias("units")))
    return (runs.join(units, "run_id", "left").groupBy("first.profile", "first.profile_detail")
            .agg(F.count(F.lit(1)).alias("run_count"), F.coalesce(F.sum("units"), F.lit(0)).cast(DBU_TYPE).alias("DBUs"),
                 F.avg(minutes_between("began", "ended")).alias("avg_run_minutes"))
            .select("profile", "profile_detail", "run_count", "DBUs",
                    (F.col("DBUs").cast("double") / F.col("run_count")).alias("dbus_per_run"), "avg_run_minutes"))


def _hours(start: str, end: str) -> Column:
    """The starts of the clock hours, in microseconds, that a time from ``start`` to ``end`` touches; none if it has no length."""
    hour = 3_600_000_000
    first, last = F.col(start) - F.pmod(F.col(start), F.lit(hour)), F.col(end) - 1
    return F.when(F.col(start) < F.col(end), F.sequence(first, last - F.pmod(last, F.lit(hour)), F.lit(hour)))


def usage_by_period(usage: DataFrame, timeline: DataFrame) -> DataFrame:
    """Compute units (``DBUs``) of each run and period, with every usage record shared among the periods it overlaps.

    Shares are in proportion to the time of overlap, cut to six decimals toward zero; the period that starts last also gets
    what remains, so a run's units add up exactly. Usage that overlaps no period of its run, or names an unknown run, has a row
    of the run with NULL times; usage without a run is left out. Rows of one run and period start are copies of one period.

    Usage and periods meet by run and clock hour, so a run of many hours doesn't pair each record with every period.
    """
    micros = lambda column: F.unix_micros(column)
    own = usage.select("record_id", F.col("usage_metadata.job_run_id").alias("run_id"), micros("usage_start_time").alias("used_from"),
                       micros("usage_end_time").alias("used_to"), (F.col("usage_quantity") * 1_000_000).cast("long").alias("units"))
    own = own.where(F.col("run_id").isNotNull())
    periods = timeline.groupBy(F.col("run_id").alias("ran"), "period_start_time").agg(F.max("period_end_time").alias("period_end_time"))
    periods = periods.withColumns({"ran_from": micros("period_start_time"), "ran_to": micros("period_end_time")})
    by_hour = own.withColumn("hour", F.explode(_hours("used_from", "used_to"))).join(
        periods.withColumn("of_hour", F.explode(_hours("ran_from", "ran_to"))), (F.col("run_id") == F.col("ran")) & (F.col("hour") == F.col("of_hour")))
    overlap = (F.least("used_to", "ran_to", F.col("hour") + 3_600_000_000) - F.greatest("used_from", "ran_from", "hour")).alias("overlap")
    record = ["record_id", "run_id", "units"]
    shared = (by_hour.select(*record, "period_start_time", "period_end_time", overlap).where("overlap > 0")
              .groupBy(*record, "period_start_time", "period_end_time").agg(F.sum("overlap").alias("overlap")))
    of_record = Window.partitionBy("record_id")
    share = F.expr("CAST(units AS DECIMAL(19,0)) * CAST(overlap AS DECIMAL(18,0)) DIV CAST(whole AS DECIMAL(18,0))")
    shared = shared.withColumns({"whole": F.sum("overlap").over(of_record), "last": F.max("period_start_time").over(of_record)}).withColumn("share", share)
    rest = F.when(F.col("period_start_time") == F.col("last"), F.col("units") - F.sum("share").over(of_record)).otherwise(0)
    shared = shared.withColumn("share", F.col("share") + rest)
    alone = own.join(shared.select("record_id").distinct(), "record_id", "left_anti").select(
        "run_id", *[F.lit(None).cast("timestamp").alias(c) for c in ("period_start_time", "period_end_time")], F.col("units").alias("share"))
    columns = ["run_id", "period_start_time", "period_end_time"]
    total = F.sum(F.col("share").cast("decimal(19,0)")) * F.lit(Decimal("0.000001"))
    return shared.select(*columns, "share").unionByName(alone).groupBy(*columns).agg(total.cast(DBU_TYPE).alias("DBUs"))
