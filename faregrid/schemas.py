"""Declared schemas of the raw trips, the fact table and the nine summaries."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import types as T

PICKUP = "tpepPickupDateTime"
DROPOFF = "tpepDropoffDateTime"

_S, _TS, _I, _D, _L, _DT = T.StringType(), T.TimestampType(), T.IntegerType(), T.DoubleType(), T.LongType(), T.DateType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Trip columns in declared order; the raw files lack tripDuration.
_TRIP_HEAD = [("vendorID", _S), (PICKUP, _TS), (DROPOFF, _TS)]
_TRIP_TAIL = [
    ("passengerCount", _I), ("tripDistance", _D), ("puLocationId", _S), ("doLocationId", _S),
    ("startLon", _D), ("startLat", _D), ("endLon", _D), ("endLat", _D), ("rateCodeId", _I),
    ("storeAndFwdFlag", _S), ("paymentType", _S), ("fareAmount", _D), ("extra", _D), ("mtaTax", _D),
    ("improvementSurcharge", _S), ("tipAmount", _D), ("tollsAmount", _D), ("totalAmount", _D),
    ("puMonth", _I), ("puYear", _I),
]

#: Trips as they land: 23 columns, ``puYear``/``puMonth`` being the folder values.
RAW_TRIPS = _struct(*_TRIP_HEAD, *_TRIP_TAIL)
#: The fact table: the raw columns plus ``tripDuration`` in whole minutes.
FACT_TRIPS = _struct(*_TRIP_HEAD, ("tripDuration", _L), *_TRIP_TAIL)
FACT_TABLE = "yellow_taxi_trips"
FACT_PARTITIONS = ("puYear", "puMonth")


@dataclass(frozen=True)
class SummarySpec:
    """A summary table: its declared columns and the key its upserts match on."""

    name: str
    schema: T.StructType
    keys: tuple[str, ...]

    @property
    def columns(self) -> list[str]:
        return [f.name for f in self.schema.fields]

    @property
    def measures(self) -> list[str]:
        return [c for c in self.columns if c not in self.keys]

    @property
    def time_key(self) -> str | None:
        """The key column holding the pick-up hour or day, if any; such tables are stored by month."""
        for name in ("trip_hour", "trip_date"):
            if name in self.keys:
                return name
        return None


def _spec(name: str, keys: tuple[str, ...], *fields: tuple[str, T.DataType]) -> SummarySpec:
    return SummarySpec(name, _struct(*fields), keys)


BY_HOUR = _spec("yellow_taxi_trips_by_hour", ("trip_date", "pickup_hour"),
                ("trip_date", _DT), ("pickup_hour", _I), ("trip_count", _L))
PER_VENDOR = _spec("trips_per_vendor", ("vendorID", "trip_date"),
                   ("vendorID", _S), ("trip_date", _DT), ("trip_count", _L))
PICKUP_ZONES = _spec("popular_pickup_zones", ("puLocationId", "trip_date", "trip_hour"),
                     ("puLocationId", _S), ("trip_date", _DT), ("trip_hour", _TS), ("trip_count", _L))
RIDE_TYPES = _spec("single_vs_group_rides", ("trip_date", "trip_hour", "ride_type"),
                   ("trip_date", _DT), ("trip_hour", _TS), ("ride_type", _S), ("trip_count", _L))
VENDOR_MONTH_FARES = _spec("total_fare_per_vendor_month", ("vendorID", "puYear", "puMonth"),
                           ("vendorID", _S), ("puYear", _I), ("puMonth", _I), ("total_fare", _D))
TIP_FRACTION = _spec("tip_fraction_per_day_vendor", ("vendorID", "trip_date"),
                     ("vendorID", _S), ("trip_date", _DT), ("tip_fraction", _D))
COST_PER_MILE = _spec("cost_per_mile_month", ("puYear", "puMonth"),
                      ("puYear", _I), ("puMonth", _I), ("cost_per_mile", _D))
FARE_RATES = _spec("fare_per_mile_minute", ("puLocationId", "doLocationId", "trip_hour"),
                   ("puLocationId", _S), ("doLocationId", _S), ("trip_hour", _TS),
                   ("avg_fare_per_mile", _D), ("avg_fare_per_minute", _D))
ZONE_PAIR_SPEED = _spec("avg_speed_per_zone_pair", ("puLocationId", "doLocationId"),
                        ("puLocationId", _S), ("doLocationId", _S), ("avg_speed_mph", _D))

#: The nine summaries in the order a refresh computes them.
SUMMARY_SPECS = (BY_HOUR, PER_VENDOR, PICKUP_ZONES, RIDE_TYPES, VENDOR_MONTH_FARES,
                 TIP_FRACTION, COST_PER_MILE, FARE_RATES, ZONE_PAIR_SPEED)
SPECS_BY_NAME = {spec.name: spec for spec in SUMMARY_SPECS}


def conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    """Select each declared field by name, cast to its declared type, in declared order."""
    return df.select(*[df[f.name].cast(f.dataType).alias(f.name) for f in schema.fields])


def ddl(schema: T.StructType) -> str:
    """Column list of ``schema`` for CREATE TABLE."""
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
