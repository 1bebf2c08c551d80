"""Six hand-computed trips that pin window edges, NULL handling and the duration units.

All values are made up for the tests. The refresh window is 2024-01-01..2024-01-31.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from faregrid.schemas import RAW_TRIPS

UTC = dt.timezone.utc
JAN = (dt.date(2024, 1, 1), dt.date(2024, 1, 31))


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=UTC)


def naive(text: str) -> dt.datetime:
    """A UTC timestamp as collected from a session whose time zone is UTC."""
    return dt.datetime.fromisoformat(text)


#: vendor, pickup, dropoff, passengers, miles, pu zone, do zone, fare, tolls, tax, tip, year, month
_ROWS = [
    ("V1", "2024-01-01 00:00:00", "2024-01-01 00:30:00", 1, 10.0, "1", "2", 30.0, 4.5, 0.5, 5.0, 2024, 1),
    ("V1", "2024-01-01 00:59:59", "2024-01-01 01:00:20", 0, 0.0, "1", "2", 3.0, 0.0, 0.5, 0.0, 2024, 1),
    ("V2", "2024-01-31 23:59:59", "2024-02-01 00:17:59", None, 3.0, "1", "2", 9.0, None, 0.5, None, 2024, 1),
    ("V2", "2024-02-01 00:00:00", "2024-02-01 00:09:00", 2, 1.0, "1", "2", 6.0, 0.0, 0.5, 1.0, 2024, 2),
    (None, "2024-01-15 12:00:00", "2024-01-15 12:01:00", 1, 1.0, None, None, 4.0, 0.0, 0.5, 1.0, 2024, 1),
    ("V1", "2024-01-15 12:10:00", "2024-01-15 12:06:30", 3, 2.0, "2", "1", -5.0, 0.0, 0.5, 0.0, 2023, 12),
]

#: tripDuration of the six trips, in whole minutes.
DURATIONS = [30, 0, 18, 9, 1, -3]


def raw_trips(spark: SparkSession, rows=None) -> DataFrame:
    """The fixture trips as landed raw rows (columns not listed above are NULL)."""
    names = [f.name for f in RAW_TRIPS.fields]
    records = []
    for vendor, pickup, dropoff, pax, miles, pu, do, fare, tolls, tax, tip, year, month in rows or _ROWS:
        record = dict.fromkeys(names)
        record.update(vendorID=vendor, tpepPickupDateTime=ts(pickup), tpepDropoffDateTime=ts(dropoff),
                      passengerCount=pax, tripDistance=miles, puLocationId=pu, doLocationId=do, fareAmount=fare,
                      tollsAmount=tolls, mtaTax=tax, tipAmount=tip, puYear=year, puMonth=month)
        records.append(tuple(record[n] for n in names))
    return spark.createDataFrame(records, RAW_TRIPS)


def land(trips: DataFrame, root: str) -> None:
    """Write raw trips as landed ``puYear=Y/puMonth=M`` folders under ``root``."""
    trips.write.mode("append").partitionBy("puYear", "puMonth").parquet(root)
