"""The nine trip summaries.

Each takes the trips of a window (fact-table columns, see
:func:`faregrid.operators.window.trips_in_window`) and returns one row per
group with at least one qualifying trip, in the declared columns of its
table. Text keys are compared exactly and a NULL key is a group of its own.
All are single ``groupBy`` aggregations, so Spark aggregates partially before
the shuffle and a hot zone or vendor costs one row per task, not a hot task.

Two measures keep a unit slip on purpose, so that new values stay comparable
with the summaries already stored: the duration is stored in minutes but
divided by 60 and 3600 as if it were in seconds, so ``avg_fare_per_minute`` is
really per hour and ``avg_speed_mph`` is 60 times too large. Pass
``true_units=True`` for fare per minute and miles per hour.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from faregrid import schemas as S
from faregrid.functions import ratio, ride_type, units_of, utc_date, utc_hour_of_day, utc_hour_start
from faregrid.schemas import PICKUP, conform

def _trip_count() -> Column:
    return F.count(F.lit(1)).alias("trip_count")


def yellow_taxi_trips_by_hour(trips: DataFrame) -> DataFrame:
    """Trips per UTC pick-up day and hour of day (0-23)."""
    out = trips.groupBy(utc_date(PICKUP).alias("trip_date"), utc_hour_of_day(PICKUP).alias("pickup_hour")).agg(_trip_count())
    return conform(out, S.BY_HOUR.schema)


def trips_per_vendor(trips: DataFrame) -> DataFrame:
    """Trips per vendor, exactly as stored, and UTC pick-up day."""
    out = trips.groupBy("vendorID", utc_date(PICKUP).alias("trip_date")).agg(_trip_count())
    return conform(out, S.PER_VENDOR.schema)


def popular_pickup_zones(trips: DataFrame) -> DataFrame:
    """Trips per pick-up zone, UTC day and clock hour. Every zone is kept; there is no ranking."""
    out = trips.groupBy("puLocationId", utc_date(PICKUP).alias("trip_date"),
                        utc_hour_start(PICKUP).alias("trip_hour")).agg(_trip_count())
    return conform(out, S.PICKUP_ZONES.schema)


def single_vs_group_rides(trips: DataFrame) -> DataFrame:
    """Trips per UTC day, clock hour and ride type (``Single`` for exactly one passenger, else ``Group``)."""
    out = trips.groupBy(utc_date(PICKUP).alias("trip_date"), utc_hour_start(PICKUP).alias("trip_hour"),
                        ride_type().alias("ride_type")).agg(_trip_count())
    return conform(out, S.RIDE_TYPES.schema)


def total_fare_per_vendor_month(trips: DataFrame) -> DataFrame:
    """Sum of ``fareAmount`` (refunds included) per vendor and landed folder month."""
    out = trips.groupBy("vendorID", "puYear", "puMonth").agg(F.sum("fareAmount").alias("total_fare"))
    return conform(out, S.VENDOR_MONTH_FARES.schema)


def tip_fraction_per_day_vendor(trips: DataFrame) -> DataFrame:
    """Share of trips with a positive tip per vendor and UTC day; a NULL tip counts as none."""
    tipped = F.count_if(F.coalesce(F.col("tipAmount") > 0, F.lit(False)))
    out = trips.groupBy("vendorID", utc_date(PICKUP).alias("trip_date")).agg(
        (tipped.cast("double") / F.count(F.lit(1)).cast("double")).alias("tip_fraction"))
    return conform(out, S.TIP_FRACTION.schema)


def cost_per_mile_month(trips: DataFrame) -> DataFrame:
    """Mean per-trip (fare + tolls + tax) / miles per folder month, over trips with positive distance.

    An unweighted mean of ratios; a trip with any NULL part is left out of the mean.
    """
    cost = F.col("fareAmount") + F.col("tollsAmount") + F.col("mtaTax")
    out = (trips.where(F.col("tripDistance") > 0)
           .groupBy("puYear", "puMonth").agg(F.avg(ratio(cost, F.col("tripDistance"))).alias("cost_per_mile")))
    return conform(out, S.COST_PER_MILE.schema)


def fare_per_mile_minute(trips: DataFrame, true_units: bool = False) -> DataFrame:
    """Mean fare per mile and per duration unit, per directed zone pair and UTC pick-up hour.

    Each mean skips its own zero or NULL divisors and keeps negative ones. By
    default the per-minute divisor is ``tripDuration / 60`` rounded to six
    places (minutes read as seconds, so the value is per hour); with
    ``true_units=True`` it is ``tripDuration`` itself.
    """
    fare = F.col("fareAmount")
    per_mile = ratio(fare, F.col("tripDistance"))
    if true_units:
        per_minute = ratio(fare, F.col("tripDuration").cast("double"))
    else:
        per_minute = ratio(fare, units_of(F.col("tripDuration"), 60))
    out = trips.groupBy("puLocationId", "doLocationId", utc_hour_start(PICKUP).alias("trip_hour")).agg(
        F.avg(per_mile).alias("avg_fare_per_mile"), F.avg(per_minute).alias("avg_fare_per_minute"))
    return conform(out, S.FARE_RATES.schema)


def avg_speed_per_zone_pair(trips: DataFrame, true_units: bool = False) -> DataFrame:
    """Mean per-trip speed per directed zone pair, over trips of at least one whole minute.

    By default distance is divided by ``tripDuration / 3600`` rounded to six
    places (minutes read as seconds: 10 miles in 30 minutes gives 1200.048);
    with ``true_units=True`` the speed is ``60 * miles / minutes``.
    """
    distance = F.col("tripDistance")
    if true_units:
        speed = (F.lit(60.0) * distance) / F.col("tripDuration").cast("double")
    else:
        speed = distance / units_of(F.col("tripDuration"), 3600)
    out = (trips.where(F.col("tripDuration") > 0)
           .groupBy("puLocationId", "doLocationId").agg(F.avg(speed).alias("avg_speed_mph")))
    return conform(out, S.ZONE_PAIR_SPEED.schema)


#: Summary functions by table name, in refresh order.
SUMMARIES: dict[str, Callable[..., DataFrame]] = {
    S.BY_HOUR.name: yellow_taxi_trips_by_hour,
    S.PER_VENDOR.name: trips_per_vendor,
    S.PICKUP_ZONES.name: popular_pickup_zones,
    S.RIDE_TYPES.name: single_vs_group_rides,
    S.VENDOR_MONTH_FARES.name: total_fare_per_vendor_month,
    S.TIP_FRACTION.name: tip_fraction_per_day_vendor,
    S.COST_PER_MILE.name: cost_per_mile_month,
    S.FARE_RATES.name: fare_per_mile_minute,
    S.ZONE_PAIR_SPEED.name: avg_speed_per_zone_pair,
}

#: Summaries whose measure depends on the duration units.
UNIT_SENSITIVE = {S.FARE_RATES.name, S.ZONE_PAIR_SPEED.name}


def summarize(name: str, trips: DataFrame, true_units: bool = False) -> DataFrame:
    """Compute summary ``name`` over ``trips``."""
    fn = SUMMARIES[name]
    return fn(trips, true_units=true_units) if name in UNIT_SENSITIVE else fn(trips)


def key_match(left: DataFrame, right: DataFrame, left_keys, right_keys, null_safe: bool) -> Column:
    """Join condition over pairs of key columns: equal, or with ``null_safe`` also both NULL."""
    pairs = [left[a].eqNullSafe(right[b]) if null_safe else left[a] == right[b]
             for a, b in zip(left_keys, right_keys, strict=True)]
    return reduce(lambda acc, c: acc & c, pairs)


def renamed_keys(df: DataFrame, keys, prefix: str) -> tuple[DataFrame, list[str]]:
    """``df`` with each key column renamed ``prefix + i``, so both sides of a join stay unambiguous."""
    names = [f"{prefix}{i}" for i in range(len(keys))]
    return df.select(*[F.col(k).alias(n) for k, n in zip(keys, names, strict=True)]), names


def full_groups(name: str, all_trips: DataFrame, window_trips: DataFrame, true_units: bool = False) -> DataFrame:
    """Summary ``name`` for the groups the window touches, each computed over all of its trips.

    A window covering part of a month then gives the same month totals as one
    covering the whole month. The touched groups are the keys of the window's
    own summary (NULL equal to NULL).

    Where the key holds the folder month, the touched months are collected (at
    most one for each folder) and filter the trips as literals, so a partitioned
    table skips the other folders and no trip is shuffled before it is
    aggregated. Zone pairs are bounded by the zones; there Catalyst moves the
    semi-join with the touched pairs below the aggregation.
    """
    keys = list(S.SPECS_BY_NAME[name].keys)
    touched = summarize(name, window_trips, true_units).select(*keys)
    by_month = {"puYear", "puMonth"} <= set(keys)
    source = all_trips
    if by_month:
        months = touched.select("puYear", "puMonth").distinct().collect()
        source = source.where(reduce(lambda a, b: a | b, [
            F.col("puYear").eqNullSafe(F.lit(y)) & F.col("puMonth").eqNullSafe(F.lit(m)) for y, m in months], F.lit(False)))
    full = summarize(name, source, true_units)
    if set(keys) == {"puYear", "puMonth"}:
        return full
    touched, touched_keys = renamed_keys(touched, keys, "_touched_")
    match = key_match(full, touched, keys, touched_keys, null_safe=True)
    # An inner join stays above the aggregation; the touched keys are unique, so it repeats no group.
    return full.join(touched, match).select(*full.columns) if by_month else full.join(touched, match, "left_semi")
