"""Usage report: pairing with run periods, both map shapes, whole-run mode, exact decimal sums."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from faregrid.operators.usage import usage_report
from tests.compare import assert_same_rows

UTC = dt.timezone.utc
DAY = dt.date(2024, 1, 1)
USAGE_SCHEMA = ("sku_name string, billing_origin_product string, usage_date date, usage_quantity decimal(18,6), "
                "usage_metadata struct<job_run_id: string>, record_type string")


def t(hour, minute=0):
    return dt.datetime(2024, 1, 1, hour, minute, tzinfo=UTC)


def usage(spark, rows):
    """Usage records made up for the test: (sku, product, quantity, run id, record type)."""
    return spark.createDataFrame([(s, p, DAY, Decimal(q), (run,), kind) for s, p, q, run, kind in rows], USAGE_SCHEMA)


def timeline(spark, rows, plain_map=False):
    value = "string" if plain_map else "struct<value: string>"
    schema = f"run_id string, period_start_time timestamp, period_end_time timestamp, job_parameters map<string, {value}>"

    def params(label):
        if label is None:
            return None
        if label == "":
            return {}
        return {"PROFILE": label if plain_map else (label,), "PROFILE_DTL": "x" if plain_map else ("x",)}
    return spark.createDataFrame([(r, s, e, params(label)) for r, s, e, label in rows], schema)


def report(df):
    return [(r.DBUs, r.elapsed_run_minutes) for r in df.collect()]


@pytest.mark.parametrize("plain_map", [False, True])
def test_two_periods_pair_once_each_unless_per_run(spark, plain_map):
    u = usage(spark, [("S", "JOBS", "10", "r1", "ORIGINAL")])
    tl = timeline(spark, [("r1", t(0), t(1), "batch_aggr"), ("r1", t(1), t(1, 15), "batch_aggr")], plain_map)
    assert_same_rows(report(usage_report(u, tl)), [(Decimal("10"), 60), (Decimal("10"), 15)])
    assert_same_rows(report(usage_report(u, tl, per_run=True)), [(Decimal("10"), 75)])


def test_equal_periods_share_a_row(spark):
    u = usage(spark, [("S", "JOBS", "10", "r1", "ORIGINAL")])
    tl = timeline(spark, [("r1", t(0), t(1), "batch_aggr"), ("r1", t(1), t(2), "batch_aggr")])
    assert_same_rows(report(usage_report(u, tl)), [(Decimal("20"), 60)])
    assert_same_rows(report(usage_report(u, tl, per_run=True)), [(Decimal("10"), 120)])


def test_labels_compare_exactly_and_missing_labels_do_not_qualify(spark):
    u = usage(spark, [("S", "JOBS", "1", r, "ORIGINAL") for r in ("a", "b", "c", "d", "e")]
              + [("S", "JOBS", "5", None, "ORIGINAL"), ("S", "JOBS", "7", "zz", "ORIGINAL")])
    tl = timeline(spark, [("a", t(0), t(1), "batch_aggr"), ("b", t(0), t(1), "Batch_Aggr"),
                          ("c", t(0), t(1), "batch_aggr "), ("d", t(0), t(1), None), ("e", t(0), t(1), "")])
    assert_same_rows(report(usage_report(u, tl)), [(Decimal("1"), 60)])


def test_retractions_subtract_and_sums_stay_exact(spark):
    u = usage(spark, [("S", "JOBS", "0.000001", "a", "ORIGINAL"), ("S", "JOBS", "-0.000001", "a", "RETRACTION"),
                      ("S", "JOBS", "123456789012.123456", "a", "ORIGINAL")])
    tl = timeline(spark, [("a", t(0), t(0, 59), "batch_aggr")])
    out = usage_report(u, tl)
    assert out.schema["DBUs"].dataType.simpleString() == "decimal(28,6)"
    assert report(out) == [(Decimal("123456789012.123456"), 59)]


def test_per_run_qualifies_a_run_when_any_period_does(spark):
    u = usage(spark, [("S", "JOBS", "3", "r", "ORIGINAL")])
    tl = timeline(spark, [("r", t(0), t(1), "adhoc"), ("r", t(1), t(1, 30), "batch_aggr")])
    assert_same_rows(report(usage_report(u, tl, per_run=True)), [(Decimal("3"), 90)])
    assert_same_rows(report(usage_report(u, tl)), [(Decimal("3"), 30)])


def test_detail_label_selects_by_another_key(spark):
    u = usage(spark, [("S", "JOBS", "4", "r", "ORIGINAL")])
    tl = timeline(spark, [("r", t(0), t(1), "adhoc")])
    assert_same_rows(report(usage_report(u, tl, profiles=["x"], label_key="PROFILE_DTL")), [(Decimal("4"), 60)])


def test_usage_by_run_pairs_each_record_with_each_period(spark):
    from faregrid.operators.usage import run_periods, usage_by_run
    u = usage(spark, [("S", "JOBS", "1", "r1", "ORIGINAL"), ("S", "JOBS", "2", None, "ORIGINAL"),
                      ("S", "JOBS", "3", "unknown", "ORIGINAL")])
    tl = timeline(spark, [("r1", t(0), t(1), "batch_aggr"), ("r1", t(1), t(1, 15), "adhoc")])
    pairs = usage_by_run(u, run_periods(tl))
    assert sorted((str(r.usage_quantity), r.run_id, r.elapsed_run_minutes, r.run_name) for r in pairs.collect()) == [
        ("1.000000", "r1", 15, "adhoc"), ("1.000000", "r1", 60, "batch_aggr")]


def test_usage_by_profile_keeps_every_label_and_unlabelled_runs(spark):
    from faregrid.operators.usage import usage_by_profile
    u = usage(spark, [("S", "JOBS", "1", r, "ORIGINAL") for r in ("a", "b", "c", "d")]
              + [("S", "JOBS", "2", "a", "ORIGINAL"), ("S", "JOBS", "9", None, "ORIGINAL")])
    tl = timeline(spark, [("a", t(0), t(1), "batch_aggr"), ("a", t(1), t(2), "batch_aggr"),
                          ("b", t(0), t(1), "Batch_Aggr"), ("c", t(0), t(1), None), ("d", t(0), t(1), "")])
    got = [(r.run_name, r.DBUs) for r in usage_by_profile(u, tl).collect()]
    assert_same_rows(got, [("batch_aggr", Decimal("6")), ("Batch_Aggr", Decimal("1")), (None, Decimal("2"))])
