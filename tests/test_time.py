"""UTC buckets and minute differences are exact and do not depend on the session time zone."""

from __future__ import annotations

import datetime as dt

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from faregrid.functions import minutes_between, utc_date, utc_hour_of_day, utc_hour_start

UTC = dt.timezone.utc


def buckets(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp, b timestamp")
    return [tuple(r) for r in df.select(utc_date("a"), utc_hour_of_day("a"), utc_hour_start("a"),
                                        minutes_between("a", "b")).collect()]


def expected(a: dt.datetime, b: dt.datetime):
    minutes = int((b - a) / dt.timedelta(minutes=1)) if a and b else None
    if a is None:
        return None, None, None, minutes
    return a.date(), a.hour, a.replace(minute=0, second=0, microsecond=0, tzinfo=None), minutes


instants = st.datetimes(min_value=dt.datetime(1960, 1, 1), max_value=dt.datetime(2040, 1, 1)).map(
    lambda d: d.replace(tzinfo=UTC))


@settings(max_examples=10, deadline=None)
@given(st.lists(st.tuples(instants, instants), min_size=1, max_size=20))
def test_matches_python_datetime_arithmetic(spark, pairs):
    got = buckets(spark, pairs)
    want = [expected(a.replace(tzinfo=None), b.replace(tzinfo=None)) for a, b in pairs]
    assert got == want


@pytest.mark.parametrize("zone", ["America/New_York", "Asia/Kolkata"])
def test_session_time_zone_does_not_move_buckets(spark, zone):
    pairs = [(dt.datetime(2014, 3, 9, 6, 50, tzinfo=UTC), dt.datetime(2014, 3, 9, 7, 10, tzinfo=UTC)),
             (dt.datetime(2014, 1, 1, 0, 0, tzinfo=UTC), dt.datetime(2013, 12, 31, 23, 56, 30, tzinfo=UTC)),
             (None, dt.datetime(2014, 1, 1, tzinfo=UTC))]
    df = spark.createDataFrame(pairs, "a timestamp, b timestamp")
    select = [utc_date("a").alias("d"), utc_hour_of_day("a").alias("h"), minutes_between("a", "b").alias("m")]
    in_utc = [tuple(r) for r in df.select(*select).collect()]
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        in_zone = [tuple(r) for r in df.select(*select).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert in_zone == in_utc == [(dt.date(2014, 3, 9), 6, 20), (dt.date(2014, 1, 1), 0, -3), (None, None, None)]


@settings(max_examples=8, deadline=None)
@given(start=st.dates(dt.date(2012, 1, 1), dt.date(2016, 12, 31)), days=st.integers(0, 500),
       before=st.integers(0, 14), after=st.integers(0, 14))
def test_folder_month_range_matches_month_arithmetic(spark, start, days, before, after):
    from faregrid.functions import folder_months_between
    end = start + dt.timedelta(days=days)
    folders = [(y, m) for y in range(2010, 2019) for m in range(1, 13)]
    df = spark.createDataFrame(folders, "puYear int, puMonth int")
    got = sorted(tuple(r) for r in df.where(folder_months_between(start, end, (before, after))).collect())
    lo = start.year * 12 + start.month - 1 - before
    hi = end.year * 12 + end.month - 1 + after
    assert got == [(y, m) for y, m in folders if lo <= y * 12 + m - 1 <= hi]
