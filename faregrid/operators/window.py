"""Selecting the trips of a date window."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame

from faregrid.functions import folder_months_between, pickup_in_window, trip_duration
from faregrid.schemas import FACT_TRIPS, conform


def with_duration(raw_trips: DataFrame) -> DataFrame:
    """Add ``tripDuration`` (whole minutes, truncated toward zero) and return fact-table columns."""
    if "tripDuration" in raw_trips.columns:
        return conform(raw_trips, FACT_TRIPS)
    return conform(raw_trips.withColumn("tripDuration", trip_duration()), FACT_TRIPS)


def trips_in_window(trips: DataFrame, start: dt.date, end: dt.date, prune: bool = False,
                    prune_margin: tuple[int, int] = (0, 0)) -> DataFrame:
    """Trips whose pick-up falls on a UTC day from ``start`` to ``end`` inclusive.

    The landed folder (``puYear``, ``puMonth``) is not consulted, so trips
    filed under another month still count. With ``prune=True`` the trips must
    also lie in the folders of the window's months: a partitioned table then
    reads only those folders, at the price of dropping misfiled trips.
    ``prune_margin=(before, after)`` also reads that many folder months
    before the window and after it; the result equals the unpruned window
    whenever every trip's folder lag (see ``quality.folder_lag``) lies within
    ``-before..after``, so late-filed trips are kept while other folders are
    still skipped.
    """
    selected = trips.where(pickup_in_window(start, end))
    if prune:
        selected = selected.where(folder_months_between(start, end, prune_margin))
    return selected
