"""UTC calendar buckets and minute differences that ignore the session time zone.

Spark's ``to_date``, ``hour``, ``date_trunc`` and ``timestamp_diff`` read a
timestamp in the session time zone, so the same trips would land in other days
on a cluster configured for another zone, and minute differences would follow
daylight-saving jumps. The trip summaries are defined on UTC calendar days and
on elapsed time, so these helpers work from epoch microseconds instead. They
are plain built-in expressions and stay inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60 * 1_000_000
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR


def _floor_div(column: str, unit: int) -> str:
    """SQL for the whole ``unit``-sized steps since the epoch, rounded down (exact integer arithmetic)."""
    micros = f"unix_micros(`{column}`)"
    return f"(({micros} - pmod({micros}, {unit})) div {unit})"


def utc_date(column: str) -> Column:
    """Calendar date of timestamp column ``column`` in UTC."""
    return F.expr(f"date_from_unix_date(CAST({_floor_div(column, MICROS_PER_DAY)} AS INT))")


def utc_hour_start(column: str) -> Column:
    """Timestamp column ``column`` truncated to the start of its UTC clock hour."""
    return F.expr(f"timestamp_micros({_floor_div(column, MICROS_PER_HOUR)} * {MICROS_PER_HOUR})")


def utc_hour_of_day(column: str) -> Column:
    """Hour of day of timestamp column ``column`` in UTC, 0-23."""
    return F.expr(f"CAST(pmod({_floor_div(column, MICROS_PER_HOUR)}, 24) AS INT)")


def utc_year(column: str) -> Column:
    return F.year(utc_date(column))


def utc_month(column: str) -> Column:
    return F.month(utc_date(column))


def minutes_between(start: str, end: str) -> Column:
    """Whole minutes from column ``start`` to column ``end`` as BIGINT; NULL if either is NULL.

    Exact integer division of the microsecond difference, truncated toward
    zero: -3.5 minutes gives -3.
    """
    return F.expr(f"(unix_micros(`{end}`) - unix_micros(`{start}`)) div {MICROS_PER_MINUTE}")


def day_start(day: dt.date) -> dt.datetime:
    """The UTC instant at which calendar ``day`` begins."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)
