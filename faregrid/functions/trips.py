"""Expressions over trip columns: duration, the date window, ride type, ratios."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F

from faregrid.functions.time import day_start, minutes_between
from faregrid.schemas import DROPOFF, PICKUP


def trip_duration(pickup: str = PICKUP, dropoff: str = DROPOFF) -> Column:
    """``tripDuration``: whole minutes from pick-up to drop-off, truncated toward zero, as BIGINT.

    May be zero, negative (clock errors) or NULL (a missing timestamp).
    """
    return minutes_between(pickup, dropoff)


def pickup_in_window(start: dt.date, end: dt.date, pickup: str = PICKUP) -> Column:
    """Pick-up falls on a UTC calendar day from ``start`` to ``end``, both days whole.

    A half-open range of plain timestamp literals, so Parquet can push it down
    and skip row groups; NULL pick-ups are excluded; ``start > end`` selects nothing.
    ``date.max`` as ``end`` leaves the window open.
    """
    since = F.col(pickup) >= F.lit(day_start(start))
    return since if end == dt.date.max else since & (F.col(pickup) < F.lit(day_start(end + dt.timedelta(days=1))))


def _shift_month(day: dt.date, months: int) -> tuple[int, int]:
    index = day.year * 12 + day.month - 1 + months
    return index // 12, index % 12 + 1


def folder_months_between(start: dt.date, end: dt.date, margin: tuple[int, int] = (0, 0)) -> Column:
    """The landed folder ``(puYear, puMonth)`` lies between the months of ``start`` and ``end``.

    ``margin`` widens the range by that many months before the start and
    after the end. Equal to ``puYear * 100 + puMonth BETWEEN ...``, but
    written as plain comparisons over the partition columns: a partitioned
    table prunes folders with it, and a flat Parquet input pushes it into the scan.
    """
    first_year, first_month = _shift_month(start, -margin[0])
    last_year, last_month = _shift_month(end, margin[1])
    year, month = F.col("puYear"), F.col("puMonth")
    after_start = (year > first_year) | ((year == first_year) & (month >= first_month))
    before_end = (year < last_year) | ((year == last_year) & (month <= last_month))
    return after_start & before_end


def ride_type(passengers: str = "passengerCount") -> Column:
    """``Single`` for exactly one passenger; zero, negative, larger and NULL counts are ``Group``."""
    return F.when(F.col(passengers) == 1, F.lit("Single")).otherwise(F.lit("Group"))


def ratio(numerator: Column, denominator: Column) -> Column:
    """``numerator / denominator``, NULL where the denominator is zero or NULL."""
    return numerator / F.nullif(denominator, F.lit(0))


def units_of(duration_minutes: Column, divisor: int) -> Column:
    """``duration / divisor`` as SQL decimal arithmetic: rounded half-up to six places.

    Dividing a BIGINT by the decimal literal ``60.0`` or ``3600.0`` yields
    ``decimal(27,6)``; the fare-per-minute and speed summaries are defined on
    that rounded divisor, so it is reproduced exactly here.
    """
    return duration_minutes / F.lit(Decimal(f"{divisor}.0"))
