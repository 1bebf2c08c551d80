"""Quality checks compared with brute-force computations on rows the tests build."""

from __future__ import annotations

import collections
import datetime as dt

from faregrid.operators import quality
from faregrid.operators.window import with_duration
from faregrid.schemas import FARE_RATES, RAW_TRIPS
from tests.compare import assert_same_rows
from tests.fixtures import raw_trips

D = dt.date


def odd_rows(spark):
    """Fixture trips plus exact repeats, a -0.0 twin, a NULL pick-up and a NULL-heavy repeat (all made up)."""
    base = [tuple(r) for r in raw_trips(spark).collect()]
    zero = list(base[1])
    zero[RAW_TRIPS.fieldNames().index("tripDistance")] = -0.0
    no_pickup = list(base[0])
    no_pickup[RAW_TRIPS.fieldNames().index("tpepPickupDateTime")] = None
    empty = tuple([None] * 21 + [5, 2024])
    rows = base + [base[0], base[0], base[4], tuple(zero), tuple(no_pickup), empty, empty]
    return spark.createDataFrame(rows, RAW_TRIPS)


def test_duplicates_match_a_brute_force_count(spark):
    trips = odd_rows(spark)
    counts = collections.Counter(tuple(0.0 if v == 0 and isinstance(v, float) else v for v in r)
                                 for r in trips.collect())
    expected = [key + (n,) for key, n in counts.items() if n > 1]
    got = quality.duplicate_trips(trips)
    assert got.columns == RAW_TRIPS.fieldNames() + ["copies"]
    assert_same_rows(got.collect(), expected)
    assert sum(n for *_, n in expected) - len(expected) == trips.count() - trips.distinct().count()


def test_misfiled_counts_match_a_brute_force_count(spark):
    trips = odd_rows(spark)
    folders = collections.defaultdict(lambda: [0, 0, []])
    for r in trips.collect():
        entry = folders[(r.puYear, r.puMonth)]
        entry[0] += 1
        pickup = r.tpepPickupDateTime
        entry[1] += pickup is None or (pickup.year, pickup.month) != (r.puYear, r.puMonth)
        if pickup is not None:
            entry[2].append(pickup)
    expected = [(y, m, n, bad, min(p) if p else None, max(p) if p else None) for (y, m), (n, bad, p) in folders.items()]
    assert_same_rows(quality.misfiled_trips(trips).collect(), expected)


def test_reconciliation_agrees_with_null_keys_and_is_zero_when_empty(spark):
    trips = with_duration(odd_rows(spark))
    (row,) = quality.window_count_reconciliation(trips, D(2024, 1, 1), D(2024, 1, 31)).collect()
    assert len(set(row)) == 1 and row.window_trips == 9
    (empty,) = quality.window_count_reconciliation(trips, D(2024, 2, 1), D(2024, 1, 1)).collect()
    assert tuple(empty) == (0, 0, 0, 0, 0)


def test_folder_lag_matches_a_brute_force_count(spark):
    trips = odd_rows(spark)
    expected = collections.Counter()
    for r in trips.collect():
        pickup = r.tpepPickupDateTime
        lag = None if pickup is None else (r.puYear * 12 + r.puMonth) - (pickup.year * 12 + pickup.month)
        expected[(r.puYear, r.puMonth, lag)] += 1
    got = quality.folder_lag(trips)
    assert got.columns == ["puYear", "puMonth", "lag_months", "trip_count"]
    assert_same_rows(got.collect(), [k + (n,) for k, n in expected.items()])


def test_outdated_rows_name_each_problem(spark):
    hour = dt.datetime(2014, 1, 1, 5)
    stored = [("1", None, hour, 2.0, 3.0), ("1", None, hour, 2.5, 3.0), ("2", "3", hour, None, 1.0), ("4", "4", hour, 1.0, None),
              ("5", "5", hour, 1.004, None), ("9", "9", hour, 1.0, 1.0), ("9", "8", hour, 1.0, 1.0), ("9", "8", hour, 1.0, 1.0)]
    fresh = [("1", None, hour, 2.0, 3.0), ("2", "3", hour, 1.0, 1.0), ("4", "4", hour, 1.0, 1.0), ("5", "5", hour, 1.0, None),
             ("6", None, hour, None, None)]
    found = quality.outdated_rows(*[spark.createDataFrame(r, FARE_RATES.schema) for r in (stored, fresh)], FARE_RATES)
    assert sorted(((r.puLocationId, r.doLocationId, r.problem, r.stored_rows) for r in found.collect()), key=str) == sorted([
        ("1", None, "repeated", 2), ("1", None, "outdated", 2), ("2", "3", "outdated", 1), ("4", "4", "outdated", 1),
        ("6", None, "missing", 0), ("9", "8", "repeated", 2)], key=str)
