"""Runnable jobs over a folder of Parquet tables, one function per report.

Every job takes ``(spark, data_dir)``, reads the tables it needs from
``<data_dir>/<table>.parquet`` and returns a DataFrame. Jobs that write work
in a fresh database rooted under the session's shared ``spark.checkpoint.dir``
folder, so repeated runs never see each other's tables, and they return a
DataFrame reading the written table.

Tables read:

* ``yellow_trips``: landed raw trips (``puYear``/``puMonth`` are the folder);
* ``vendor_day_trip_counts``, ``vendor_month_fare_totals``, ``zone_pair_speeds``,
  ``zone_pair_hour_fares``: summary tables left by earlier refreshes;
* ``billing_usage`` and ``run_timeline``: metered usage and job run periods.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from faregrid.operators import quality
from faregrid.operators.summaries import summarize
from faregrid.operators.totals import Totals
from faregrid.operators.usage import run_costs, usage_by_period
from faregrid.operators.usage import usage_by_profile as _usage_by_profile
from faregrid.operators.usage import usage_report as _usage_report
from faregrid.operators.window import trips_in_window as _trips_in_window
from faregrid.operators.window import with_duration
from faregrid.operators.zones import busiest_zones
from faregrid.plans.pipeline import refresh, refresh_summary, replace_groups, summary_source
from faregrid.schemas import PICKUP, RAW_TRIPS, SPECS_BY_NAME, SUMMARY_SPECS
from faregrid.session import fresh_path
from faregrid.sources import tables

#: The window every summary job uses unless told otherwise: the year 2014.
START = dt.date(2014, 1, 1)
END = dt.date(2014, 12, 31)
#: Two overlapping windows for the refresh-twice jobs: first half, then second half of 2014.
FIRST_HALF = (dt.date(2014, 1, 1), dt.date(2014, 6, 30))
SECOND_HALF = (dt.date(2014, 6, 15), dt.date(2014, 12, 31))

#: Stored table each summary is upserted into by the stored-table refresh jobs.
STORED_TABLES = {
    "trips_per_vendor": "vendor_day_trip_counts",
    "total_fare_per_vendor_month": "vendor_month_fare_totals",
    "avg_speed_per_zone_pair": "zone_pair_speeds",
    "fare_per_mile_minute": "zone_pair_hour_fares",
}

#: The summary's name and the columns of all nine tables.
REFRESHED_COLUMNS = [
    "summary", "vendorID", "puLocationId", "doLocationId", "trip_date", "trip_hour", "pickup_hour", "ride_type", "puYear",
    "puMonth", "trip_count", "total_fare", "tip_fraction", "cost_per_mile", "avg_fare_per_mile", "avg_fare_per_minute",
    "avg_speed_mph",
]


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def read_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed trips with their ``tripDuration``, in fact-table columns."""
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir.rstrip('/')}/yellow_trips.parquet")
    return with_duration(raw)


def fresh_database(spark: SparkSession) -> str:
    """A new database rooted in a new folder under the shared checkpoint folder."""
    db = f"faregrid_{uuid.uuid4().hex[:12]}"
    tables.create_namespace(spark, db, fresh_path(spark, "warehouse"))
    return db


# ---------------------------------------------------------------- window selection

def trips_in_window(spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Trips picked up on a UTC day of the window, whatever folder they were filed in."""
    return _trips_in_window(read_trips(spark, data_dir), start, end)


def trips_in_window_pruned(spark: SparkSession, data_dir: str, start: dt.date = START,
                           end: dt.date = END) -> DataFrame:
    """Window trips that also lie in the folders of the window's months."""
    return _trips_in_window(read_trips(spark, data_dir), start, end, prune=True)


# ---------------------------------------------------------------- the nine summaries

def _summary(name: str, spark: SparkSession, data_dir: str, start: dt.date, end: dt.date, *,
             true_units: bool = False, full_groups: bool = False, prune: bool = False) -> DataFrame:
    return summary_source(name, read_trips(spark, data_dir), start, end, true_units=true_units,
                          full_groups=full_groups, prune=prune)


def yellow_taxi_trips_by_hour(spark: SparkSession, data_dir: str, start: dt.date = START,
                              end: dt.date = END) -> DataFrame:
    """Trips per UTC pick-up day and hour of day."""
    return _summary("yellow_taxi_trips_by_hour", spark, data_dir, start, end)


def trips_per_vendor(spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Trips per vendor and UTC pick-up day."""
    return _summary("trips_per_vendor", spark, data_dir, start, end)


def popular_pickup_zones(spark: SparkSession, data_dir: str, start: dt.date = START,
                         end: dt.date = END) -> DataFrame:
    """Trips per pick-up zone, day and clock hour."""
    return _summary("popular_pickup_zones", spark, data_dir, start, end)


def single_vs_group_rides(spark: SparkSession, data_dir: str, start: dt.date = START,
                          end: dt.date = END) -> DataFrame:
    """Trips per day, clock hour and ride type."""
    return _summary("single_vs_group_rides", spark, data_dir, start, end)


def total_fare_per_vendor_month(spark: SparkSession, data_dir: str, start: dt.date = START,
                                end: dt.date = END) -> DataFrame:
    """Metered fare per vendor and landed folder month."""
    return _summary("total_fare_per_vendor_month", spark, data_dir, start, end)


def tip_fraction_per_day_vendor(spark: SparkSession, data_dir: str, start: dt.date = START,
                                end: dt.date = END) -> DataFrame:
    """Share of trips with a positive tip per vendor and day."""
    return _summary("tip_fraction_per_day_vendor", spark, data_dir, start, end)


def cost_per_mile_month(spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Mean per-trip cost per mile per folder month."""
    return _summary("cost_per_mile_month", spark, data_dir, start, end)


def fare_per_mile_minute(spark: SparkSession, data_dir: str, start: dt.date = START,
                         end: dt.date = END) -> DataFrame:
    """Mean fare per mile and per duration unit, per zone pair and pick-up hour."""
    return _summary("fare_per_mile_minute", spark, data_dir, start, end)


def avg_speed_per_zone_pair(spark: SparkSession, data_dir: str, start: dt.date = START,
                            end: dt.date = END) -> DataFrame:
    """Mean per-trip speed per directed zone pair."""
    return _summary("avg_speed_per_zone_pair", spark, data_dir, start, end)


def fare_per_mile_minute_true_units(spark: SparkSession, data_dir: str, start: dt.date = START,
                                    end: dt.date = END) -> DataFrame:
    """Fare per mile and per true minute, per zone pair and pick-up hour."""
    return _summary("fare_per_mile_minute", spark, data_dir, start, end, true_units=True)


def avg_speed_per_zone_pair_true_units(spark: SparkSession, data_dir: str, start: dt.date = START,
                                       end: dt.date = END) -> DataFrame:
    """Mean per-trip speed in true miles per hour, per zone pair."""
    return _summary("avg_speed_per_zone_pair", spark, data_dir, start, end, true_units=True)


def total_fare_per_vendor_month_full_groups(spark: SparkSession, data_dir: str, start: dt.date = START,
                                            end: dt.date = END) -> DataFrame:
    """Fare totals of the vendor-months the window touches, over all of their trips."""
    return _summary("total_fare_per_vendor_month", spark, data_dir, start, end, full_groups=True)


def cost_per_mile_month_full_groups(spark: SparkSession, data_dir: str, start: dt.date = START,
                                    end: dt.date = END) -> DataFrame:
    """Cost per mile of the folder months the window touches, over all of their trips."""
    return _summary("cost_per_mile_month", spark, data_dir, start, end, full_groups=True)


def avg_speed_per_zone_pair_full_groups(spark: SparkSession, data_dir: str, start: dt.date = START,
                                        end: dt.date = END) -> DataFrame:
    """Speed of the zone pairs the window touches, over all of their trips of any date."""
    return _summary("avg_speed_per_zone_pair", spark, data_dir, start, end, full_groups=True)


def total_fare_per_vendor_month_pruned(spark: SparkSession, data_dir: str, start: dt.date = START,
                                       end: dt.date = END) -> DataFrame:
    """Fare totals reading only the folders of the window's months."""
    return _summary("total_fare_per_vendor_month", spark, data_dir, start, end, prune=True)


# ---------------------------------------------------------------- data quality

def misfiled_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per landed folder, trips whose pick-up month differs from the folder's."""
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir.rstrip('/')}/yellow_trips.parquet")
    return quality.misfiled_trips(raw)


def folder_lag_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per landed folder and months between pick-up and folder."""
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir.rstrip('/')}/yellow_trips.parquet")
    return quality.folder_lag(raw)


def duplicate_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trip records delivered more than once, with their number of copies."""
    raw = spark.read.schema(RAW_TRIPS).parquet(f"{data_dir.rstrip('/')}/yellow_trips.parquet")
    return quality.duplicate_trips(raw)


def window_count_reconciliation(spark: SparkSession, data_dir: str, start: dt.date = START,
                                end: dt.date = END) -> DataFrame:
    """The window's trip count beside the totals of the four trip-count summaries."""
    return quality.window_count_reconciliation(read_trips(spark, data_dir), start, end)


def trips_behind_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many trips each published fare, cost and speed measure rests on, per landed folder."""
    return quality.trips_behind_measures(read_trips(spark, data_dir))


def busiest_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten busiest pick-up zones of each month, and how each ranked the month before."""
    return busiest_zones(read_trips(spark, data_dir))


# ---------------------------------------------------------------- usage report

def outdated_summary_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of the four stored summaries that are missing, repeated or no longer agree with the trips of all dates."""
    trips = read_trips(spark, data_dir).where(F.col(PICKUP).isNotNull())
    parts = []
    for name, table in STORED_TABLES.items():
        spec = SPECS_BY_NAME[name]
        found = quality.outdated_rows(read_table(spark, data_dir, table), summarize(name, trips), spec)
        parts.append(found.withColumn("stored_table", F.lit(table)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(
        "stored_table", "vendorID", "trip_date", "puYear", "puMonth", "puLocationId", "doLocationId", "trip_hour", "problem",
        "stored_rows")


def usage_report(spark: SparkSession, data_dir: str, profiles: tuple[str, ...] = ("batch_aggr",),
                 label_key: str = "PROFILE") -> DataFrame:
    """Compute units of runs labelled ``batch_aggr``, once per run period."""
    return _usage_report(read_table(spark, data_dir, "billing_usage"), read_table(spark, data_dir, "run_timeline"),
                         profiles, label_key)


def usage_report_per_run(spark: SparkSession, data_dir: str, profiles: tuple[str, ...] = ("batch_aggr",),
                         label_key: str = "PROFILE") -> DataFrame:
    """Compute units of runs labelled ``batch_aggr``, once per run with its whole elapsed time."""
    return _usage_report(read_table(spark, data_dir, "billing_usage"), read_table(spark, data_dir, "run_timeline"),
                         profiles, label_key, per_run=True)


def usage_report_detail_label(spark: SparkSession, data_dir: str,
                              profiles: tuple[str, ...] = ("w1_c8_m32_y1", "w1_c8_m32_y5")) -> DataFrame:
    """Compute units of runs selected by the finer ``PROFILE_DTL`` label (one-worker, 8-core, 32 GB runs)."""
    return _usage_report(read_table(spark, data_dir, "billing_usage"), read_table(spark, data_dir, "run_timeline"),
                         profiles, "PROFILE_DTL")


def usage_by_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute units per run profile label (NULL for unlabelled runs), SKU, product and day."""
    return _usage_by_profile(read_table(spark, data_dir, "billing_usage"), read_table(spark, data_dir, "run_timeline"))


def run_usage_by_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's metered usage, shared among the periods it ran in."""
    return usage_by_period(read_table(spark, data_dir, "billing_usage"), read_table(spark, data_dir, "run_timeline"))


def run_cost_by_cluster_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """What runs cost and how long they take, by the cluster and workload labels they were started with."""
    return run_costs(read_table(spark, data_dir, "billing_usage"), read_table(spark, data_dir, "run_timeline"))


# ---------------------------------------------------------------- refreshes of stored tables

def _refresh_stored(name: str, spark: SparkSession, data_dir: str,
                    windows: list[tuple[dt.date, dt.date]], **options) -> DataFrame:
    """Copy the stored table of ``name`` into a fresh database, refresh it once per window, return it."""
    spec = SPECS_BY_NAME[name]
    stored = STORED_TABLES[name]
    db = fresh_database(spark)
    tables.create_summary(spark, db, spec, stored, initial=read_table(spark, data_dir, stored))
    trips = read_trips(spark, data_dir)
    for start, end in windows:
        refresh_summary(spark, db, name, trips, start, end, table=stored, **options)
    return tables.read_summary(spark, db, stored, spec)


def refresh_trips_per_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert 2014's trips per vendor and day into the stored counts; a NULL vendor never matches."""
    return _refresh_stored("trips_per_vendor", spark, data_dir, [(START, END)])


def refresh_trips_per_vendor_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert 2014's trips per vendor and day, a NULL vendor matching a NULL vendor."""
    return _refresh_stored("trips_per_vendor", spark, data_dir, [(START, END)], null_safe=True)


def refresh_trips_per_vendor_twice(spark: SparkSession, data_dir: str) -> DataFrame:
    """The plain vendor-day upsert run twice for 2014: NULL-vendor rows are added again."""
    return _refresh_stored("trips_per_vendor", spark, data_dir, [(START, END), (START, END)])


def refresh_total_fare_per_vendor_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert 2014's fare totals per vendor and folder month into the stored totals."""
    return _refresh_stored("total_fare_per_vendor_month", spark, data_dir, [(START, END)])


def refresh_total_fare_per_vendor_month_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert 2014's fare totals, a NULL vendor matching a NULL vendor."""
    return _refresh_stored("total_fare_per_vendor_month", spark, data_dir, [(START, END)], null_safe=True)


def refresh_total_fare_per_vendor_month_full_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert whole-month fare totals of the vendor-months 2014 touches."""
    return _refresh_stored("total_fare_per_vendor_month", spark, data_dir, [(START, END)], full_groups=True)


def refresh_partial_month_fares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh fare totals for 2014, then for 2014-06-15..20: the few days replace June's totals."""
    return _refresh_stored("total_fare_per_vendor_month", spark, data_dir,
                           [(START, END), (dt.date(2014, 6, 15), dt.date(2014, 6, 20))])


def refresh_avg_speed_per_zone_pair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert 2014's mean speeds per zone pair into the stored all-time table."""
    return _refresh_stored("avg_speed_per_zone_pair", spark, data_dir, [(START, END)])


def refresh_avg_speed_per_zone_pair_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert 2014's mean speeds, NULL zones matching NULL zones."""
    return _refresh_stored("avg_speed_per_zone_pair", spark, data_dir, [(START, END)], null_safe=True)


def refresh_avg_speed_per_zone_pair_full_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all-time mean speeds of the zone pairs 2014 touches."""
    return _refresh_stored("avg_speed_per_zone_pair", spark, data_dir, [(START, END)], full_groups=True)


def refresh_fare_per_mile_minute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert 2014's fare per mile and per duration unit per zone pair and hour."""
    return _refresh_stored("fare_per_mile_minute", spark, data_dir, [(START, END)])


def refresh_fare_per_mile_minute_null_safe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert 2014's fare rates, NULL zones matching NULL zones."""
    return _refresh_stored("fare_per_mile_minute", spark, data_dir, [(START, END)], null_safe=True)


def stored_summaries(spark: SparkSession, db: str) -> DataFrame:
    """Every row of the nine summary tables of ``db``: the table's name as ``summary``, and the columns of all nine."""
    stored = [tables.read_summary(spark, db, spec.name, spec).withColumn("summary", F.lit(spec.name)) for spec in SUMMARY_SPECS]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), stored).select(*REFRESHED_COLUMNS)


def refresh_all_null_safe(spark: SparkSession, data_dir: str, start: dt.date = START, end: dt.date = END) -> DataFrame:
    """Refresh all nine summaries twice for one window, a NULL key matching a NULL key.

    Returns every stored row after each refresh (``refresh`` 1 or 2, ``summary``
    and the columns of all tables); a rerun leaves the stored rows as they were.
    """
    db, trips, path = fresh_database(spark), read_trips(spark, data_dir), fresh_path(spark, "refreshed")
    for spec in SUMMARY_SPECS:
        stored = read_table(spark, data_dir, STORED_TABLES[spec.name]) if spec.name in STORED_TABLES else None
        tables.create_summary(spark, db, spec, initial=stored)
    for number in (1, 2):
        refresh(spark, db, start, end, trips=trips, null_safe=True)
        stored_summaries(spark, db).select(F.lit(number).alias("refresh"), "*").write.parquet(path, mode="append")
    return spark.read.parquet(path)


def repair_stored_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four stored summaries after a repair: one row with fresh measures for every key that trips of any date have.

    Keys without trips are history and stay as stored, repeats included.
    """
    db = fresh_database(spark)
    totals = Totals.of(read_trips(spark, data_dir).where(F.col(PICKUP).isNotNull()), tuple(STORED_TABLES))
    parts = []
    for name, table in STORED_TABLES.items():
        spec, fresh = SPECS_BY_NAME[name], totals.summary(name)
        tables.create_summary(spark, db, spec, table, initial=read_table(spark, data_dir, table))
        replace_groups(spark, db, table, spec, fresh, fresh)
        parts.append(tables.read_summary(spark, db, table, spec).withColumn("stored_table", F.lit(table)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts).select(
        "stored_table", "vendorID", "trip_date", "puYear", "puMonth", "puLocationId", "doLocationId", "trip_hour", "trip_count",
        "total_fare", "avg_speed_mph", "avg_fare_per_mile", "avg_fare_per_minute")


# ---------------------------------------------------------------- refreshes from empty tables

def _refresh_halves(name: str, spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh a new summary table with the first, then the overlapping second half of 2014."""
    spec = SPECS_BY_NAME[name]
    db = fresh_database(spark)
    trips = read_trips(spark, data_dir)
    for start, end in (FIRST_HALF, SECOND_HALF):
        refresh_summary(spark, db, name, trips, start, end)
    return tables.read_summary(spark, db, name, spec)


def refresh_yellow_taxi_trips_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per day and hour kept by two overlapping refreshes."""
    return _refresh_halves("yellow_taxi_trips_by_hour", spark, data_dir)


def refresh_popular_pickup_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trips per zone, day and hour kept by two overlapping refreshes."""
    return _refresh_halves("popular_pickup_zones", spark, data_dir)


def refresh_single_vs_group_rides(spark: SparkSession, data_dir: str) -> DataFrame:
    """Single and group ride counts kept by two overlapping refreshes."""
    return _refresh_halves("single_vs_group_rides", spark, data_dir)


def refresh_tip_fraction_per_day_vendor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tip fractions per vendor and day kept by two overlapping refreshes."""
    return _refresh_halves("tip_fraction_per_day_vendor", spark, data_dir)


def refresh_cost_per_mile_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost per mile per folder month kept by two overlapping refreshes; a partial month replaces a whole one."""
    return _refresh_halves("cost_per_mile_month", spark, data_dir)
