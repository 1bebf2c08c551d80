"""The nine summaries on hand-computed trips, including NULL keys, edges and both duration units."""

from __future__ import annotations

import datetime as dt

import pytest

from faregrid.operators import summaries as A
from faregrid.operators.window import trips_in_window, with_duration
from tests.compare import assert_same_rows
from tests.fixtures import DURATIONS, JAN, naive, raw_trips

D = dt.date


@pytest.fixture(scope="module")
def window(spark):
    return trips_in_window(with_duration(raw_trips(spark)), *JAN)


def rows(df):
    return df.collect()


def test_duration_is_whole_minutes_truncated_toward_zero(spark):
    got = [r.tripDuration for r in with_duration(raw_trips(spark)).collect()]
    assert got == DURATIONS


def test_window_keeps_both_end_days_whole_and_drops_the_next_day(window):
    picked = sorted(r.tpepPickupDateTime for r in window.collect())
    assert picked[0] == naive("2024-01-01 00:00:00")
    assert picked[-1] == naive("2024-01-31 23:59:59")
    assert len(picked) == 5


def test_reversed_window_selects_nothing(spark):
    trips = with_duration(raw_trips(spark))
    assert trips_in_window(trips, D(2024, 2, 1), D(2024, 1, 1)).count() == 0


def test_trips_by_hour(window):
    assert_same_rows(rows(A.yellow_taxi_trips_by_hour(window)),
                     [(D(2024, 1, 1), 0, 2), (D(2024, 1, 15), 12, 2), (D(2024, 1, 31), 23, 1)])


def test_trips_per_vendor_keeps_null_vendor_as_a_group(window):
    assert_same_rows(rows(A.trips_per_vendor(window)),
                     [(None, D(2024, 1, 15), 1), ("V1", D(2024, 1, 1), 2), ("V1", D(2024, 1, 15), 1),
                      ("V2", D(2024, 1, 31), 1)])


def test_popular_pickup_zones(window):
    assert_same_rows(rows(A.popular_pickup_zones(window)), [
        (None, D(2024, 1, 15), naive("2024-01-15 12:00:00"), 1), ("1", D(2024, 1, 1), naive("2024-01-01 00:00:00"), 2),
        ("1", D(2024, 1, 31), naive("2024-01-31 23:00:00"), 1), ("2", D(2024, 1, 15), naive("2024-01-15 12:00:00"), 1)])


def test_single_vs_group_counts_zero_and_null_riders_as_group(window):
    h0, h12, h23 = naive("2024-01-01 00:00:00"), naive("2024-01-15 12:00:00"), naive("2024-01-31 23:00:00")
    assert_same_rows(rows(A.single_vs_group_rides(window)), [
        (D(2024, 1, 1), h0, "Group", 1), (D(2024, 1, 1), h0, "Single", 1), (D(2024, 1, 15), h12, "Group", 1),
        (D(2024, 1, 15), h12, "Single", 1), (D(2024, 1, 31), h23, "Group", 1)])


def test_total_fare_groups_by_folder_not_pickup_month(window):
    assert_same_rows(rows(A.total_fare_per_vendor_month(window)),
                     [(None, 2024, 1, 4.0), ("V1", 2023, 12, -5.0), ("V1", 2024, 1, 33.0), ("V2", 2024, 1, 9.0)])


def test_tip_fraction_counts_null_tip_as_none(window):
    assert_same_rows(rows(A.tip_fraction_per_day_vendor(window)),
                     [(None, D(2024, 1, 15), 1.0), ("V1", D(2024, 1, 1), 0.5), ("V1", D(2024, 1, 15), 0.0),
                      ("V2", D(2024, 1, 31), 0.0)])


def test_cost_per_mile_is_a_mean_of_ratios_skipping_null_parts(window):
    assert_same_rows(rows(A.cost_per_mile_month(window)), [(2023, 12, -2.25), (2024, 1, 4.0)])


def test_fare_per_mile_minute_keeps_the_unit_slip(window):
    got = rows(A.fare_per_mile_minute(window))
    expected = [(None, None, naive("2024-01-15 12:00:00"), 4.0, 4 / 0.016667),
                ("1", "2", naive("2024-01-01 00:00:00"), 3.0, 60.0),
                ("1", "2", naive("2024-01-31 23:00:00"), 3.0, 30.0),
                ("2", "1", naive("2024-01-15 12:00:00"), -2.5, 100.0)]
    assert_same_rows(got, expected)


def test_fare_per_minute_in_true_units(window):
    got = [(r.puLocationId, r.trip_hour, r.avg_fare_per_minute) for r in rows(A.fare_per_mile_minute(window, True))]
    assert_same_rows(got, [(None, naive("2024-01-15 12:00:00"), 4.0), ("1", naive("2024-01-01 00:00:00"), 1.0),
                           ("1", naive("2024-01-31 23:00:00"), 0.5), ("2", naive("2024-01-15 12:00:00"), 5 / 3)])


def test_speed_keeps_the_unit_slip_and_skips_short_trips(window):
    assert_same_rows(rows(A.avg_speed_per_zone_pair(window)),
                     [(None, None, 1 / 0.000278), ("1", "2", (10 / 0.008333 + 3 / 0.005) / 2)])


def test_speed_in_true_units(window):
    assert_same_rows(rows(A.avg_speed_per_zone_pair(window, true_units=True)),
                     [(None, None, 60.0), ("1", "2", 15.0)])


def test_every_count_summary_sums_to_the_window(window):
    for fn in (A.yellow_taxi_trips_by_hour, A.trips_per_vendor, A.popular_pickup_zones, A.single_vs_group_rides):
        assert sum(r.trip_count for r in fn(window).collect()) == window.count()


def test_full_groups_recompute_touched_groups_over_all_trips(spark):
    trips = with_duration(raw_trips(spark))
    mid_jan = trips_in_window(trips, D(2024, 1, 15), D(2024, 1, 15))
    feb = trips_in_window(trips, D(2024, 2, 1), D(2024, 2, 29))
    assert_same_rows(rows(A.full_groups("cost_per_mile_month", trips, mid_jan)), [(2023, 12, -2.25), (2024, 1, 4.0)])
    assert_same_rows(rows(A.full_groups("avg_speed_per_zone_pair", trips, feb)),
                     [("1", "2", (10 / 0.008333 + 3 / 0.005 + 1 / 0.0025) / 3)])
    assert_same_rows(rows(A.full_groups("total_fare_per_vendor_month", trips, mid_jan)),
                     [(None, 2024, 1, 4.0), ("V1", 2023, 12, -5.0)])


def test_a_pruning_margin_keeps_trips_filed_in_nearby_folders(spark):
    trips = with_duration(raw_trips(spark))
    unpruned = trips_in_window(trips, *JAN).collect()
    assert len(trips_in_window(trips, *JAN, prune=True).collect()) == len(unpruned) - 1
    assert_same_rows(trips_in_window(trips, *JAN, prune=True, prune_margin=(1, 0)).collect(), unpruned)
    december = trips_in_window(trips, D(2023, 12, 1), D(2023, 12, 31), prune=True, prune_margin=(0, 1))
    assert december.count() == 0
