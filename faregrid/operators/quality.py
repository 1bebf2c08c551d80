"""Data-quality checks on landed trips: misfiled folders, repeated deliveries, summary totals."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from faregrid.functions import utc_month, utc_year
from faregrid.operators import summaries as A
from faregrid.operators.window import trips_in_window
from faregrid.schemas import PICKUP, RAW_TRIPS, SummarySpec, conform


def misfiled_trips(trips: DataFrame) -> DataFrame:
    """Per landed folder: its trips, those whose UTC pick-up month differs from the folder, and the pick-up range.

    A NULL pick-up counts as misfiled. Summaries grouped by folder month
    (fare totals, cost per mile) count misfiled trips under the folder.
    """
    misfiled = F.col(PICKUP).isNull() | (utc_year(PICKUP) != F.col("puYear")) | (utc_month(PICKUP) != F.col("puMonth"))
    return trips.groupBy("puYear", "puMonth").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count_if(misfiled).alias("misfiled_count"),
        F.min(PICKUP).alias("first_pickup"),
        F.max(PICKUP).alias("last_pickup"),
    )


def folder_lag(trips: DataFrame) -> DataFrame:
    """Trips per landed folder and lag: months from the UTC pick-up month to the folder's month.

    Lag 0 is a trip filed in its own month, 1 a trip that landed one month
    late, negative values trips filed early; a NULL pick-up has a NULL lag.
    The largest lags show how many folders past a window a pruned read would
    have to include to keep late trips.
    """
    folder = F.col("puYear") * 12 + F.col("puMonth")
    picked = utc_year(PICKUP) * 12 + utc_month(PICKUP)
    return (trips.groupBy("puYear", "puMonth", (folder - picked).cast("int").alias("lag_months"))
            .agg(F.count(F.lit(1)).alias("trip_count")))


def duplicate_trips(trips: DataFrame) -> DataFrame:
    """Records delivered more than once: their 23 raw values and ``copies``, the number of occurrences.

    Rows are the same record when every column is equal, NULL equal to NULL. One grouping over all columns: copies are
    combined before the shuffle, so a record repeated very many times costs one row per task.
    """
    rows = conform(trips, RAW_TRIPS)
    return rows.groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def window_count_reconciliation(trips: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """One row comparing the window's trip count with the totals of the four trip-count summaries.

    All five agree by construction, NULL vendors, zones and passenger counts
    included; a difference means a summary lost or double-counted trips. An
    empty window gives zeros. The five totals are tagged, unioned and pivoted
    into one row by a global aggregate, without joins.
    """
    window = trips_in_window(trips, start, end)
    totals = [
        ("window_trips", window.select(F.lit(1).cast("bigint").alias("n"))),
        ("by_hour_total", A.yellow_taxi_trips_by_hour(window).select(F.col("trip_count").alias("n"))),
        ("per_vendor_total", A.trips_per_vendor(window).select(F.col("trip_count").alias("n"))),
        ("pickup_zone_total", A.popular_pickup_zones(window).select(F.col("trip_count").alias("n"))),
        ("ride_type_total", A.single_vs_group_rides(window).select(F.col("trip_count").alias("n"))),
    ]
    tagged = None
    for tag, df in totals:
        part = df.select(F.lit(tag).alias("tag"), "n")
        tagged = part if tagged is None else tagged.unionByName(part)
    return tagged.agg(*[
        F.coalesce(F.sum(F.when(F.col("tag") == tag, F.col("n"))), F.lit(0)).cast("bigint").alias(tag)
        for tag, _ in totals
    ])


def outdated_rows(stored: DataFrame, fresh: DataFrame, spec: SummarySpec, tolerance: float = 0.005) -> DataFrame:
    """Keys at which a stored summary disagrees with freshly computed rows, as ``(*keys, problem, stored_rows)``.

    ``missing``: fresh but not stored; ``repeated``: stored more than once; ``outdated``: a stored measure differs from
    the fresh one by more than ``tolerance``, or one of them is NULL. A key can have two problems. Stored keys without a
    fresh row are history and never outdated. NULL keys are equal. Both sides meet in one grouping, which combines
    repeated stored rows before the shuffle.
    """
    sides = [df.select(*spec.keys, *[F.col(m).cast("double").alias(m) for m in spec.measures], F.lit(is_fresh).alias("is_fresh"))
             for df, is_fresh in ((stored, False), (fresh, True))]
    old, new = ~F.col("is_fresh"), F.col("is_fresh")
    found = [F.count_if(old).alias("stored_rows"), F.count_if(new).alias("fresh_rows")]
    differs = F.lit(False)
    for m in spec.measures:
        found += [F.max(F.when(new, F.col(m))).alias(f"{m}_fresh"), F.min(F.when(old, F.col(m))).alias(f"{m}_low"),
                  F.max(F.when(old, F.col(m))).alias(f"{m}_high"), F.count_if(old & F.col(m).isNotNull()).alias(f"{m}_known")]
        value, known = F.col(f"{m}_fresh"), F.col(f"{m}_known")
        far = (known < F.col("stored_rows")) | (value - F.col(f"{m}_low") > tolerance) | (F.col(f"{m}_high") - value > tolerance)
        differs = differs | F.when(value.isNull(), known > 0).otherwise(far)
    fresh_only, both = F.col("stored_rows") == 0, (F.col("fresh_rows") > 0) & (F.col("stored_rows") > 0)
    problems = F.array_compact(F.array(F.when(fresh_only, "missing"), F.when(F.col("stored_rows") > 1, "repeated"),
                                       F.when(both & differs, "outdated")))
    return (sides[0].unionByName(sides[1]).groupBy(*spec.keys).agg(*found)
            .select(*spec.keys, F.explode(problems).alias("problem"), "stored_rows"))


def trips_behind_measures(trips: DataFrame) -> DataFrame:
    """How many trips of each landed folder enter each fare, cost and speed measure (``used_trips``), of how many.

    The rest is silently left out: trips without a pick-up time, with a missing part, or with a divisor of zero.
    """
    fare, distance, duration = F.col("fareAmount").isNotNull(), F.col("tripDistance"), F.col("tripDuration")
    used = {
        "total_fare": fare,
        "cost_per_mile": (distance > 0) & fare & F.col("tollsAmount").isNotNull() & F.col("mtaTax").isNotNull(),
        "avg_fare_per_mile": fare & (distance != 0),
        "avg_fare_per_minute": fare & (duration != 0),
        "avg_speed_mph": (duration > 0) & distance.isNotNull(),
    }
    counts = trips.groupBy("puYear", "puMonth").agg(F.count("*").alias("trip_count"), *[
        F.count_if(F.coalesce(F.col(PICKUP).isNotNull() & rule, F.lit(False))).alias(name) for name, rule in used.items()])
    return counts.unpivot(["puYear", "puMonth", "trip_count"], list(used), "measure", "used_trips").select(
        "puYear", "puMonth", "measure", "trip_count", "used_trips")
