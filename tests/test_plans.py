"""Physical plans: filters reach the scan, partitions are pruned, no Python runs per row, no full outer join."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import uuid

import pytest

from faregrid.operators import quality
from faregrid.operators import summaries as A
from faregrid.operators.upsert import upsert
from faregrid.operators.usage import usage_by_profile, usage_report
from faregrid.operators.window import trips_in_window, with_duration
from faregrid.plans import pipeline
from faregrid.session import fresh_path
from faregrid.sources import tables
from tests.fixtures import JAN, land, raw_trips

D = dt.date


def plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def scanned_trips(spark, data_root):
    return with_duration(spark.read.parquet(f"{data_root}/sf0.001/yellow_trips.parquet"))


def test_window_is_pushed_into_the_scan_and_columns_are_pruned(scanned_trips):
    text = plan(A.trips_per_vendor(trips_in_window(scanned_trips, *JAN)))
    assert "GreaterThanOrEqual(tpepPickupDateTime" in text and "LessThan(tpepPickupDateTime" in text
    assert "ReadSchema: struct<vendorID:string,tpepPickupDateTime:timestamp>" in text


def test_no_summary_or_check_runs_python(spark, scanned_trips, data_root):
    window = trips_in_window(scanned_trips, *JAN)
    frames = [A.summarize(name, window, unit) for name in A.SUMMARIES for unit in (False, True)]
    frames += [A.full_groups(name, scanned_trips, window) for name in pipeline.WHOLE_GROUP_SUMMARIES]
    frames += [quality.duplicate_trips(scanned_trips.drop("tripDuration")), quality.misfiled_trips(scanned_trips),
               quality.window_count_reconciliation(scanned_trips, *JAN)]
    usage = spark.read.parquet(f"{data_root}/sf0.001/billing_usage.parquet")
    timeline = spark.read.parquet(f"{data_root}/sf0.001/run_timeline.parquet")
    frames += [usage_report(usage, timeline), usage_report(usage, timeline, per_run=True),
               usage_by_profile(usage, timeline), quality.folder_lag(scanned_trips)]
    for df in frames:
        text = plan(df)
        assert "PythonUDF" not in text and "EvalPython" not in text, text
        assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text, text


def test_upsert_avoids_a_full_outer_join(spark):
    target = spark.createDataFrame([("a", 1)], "k string, v bigint")
    text = plan(upsert(target, spark.createDataFrame([("a", 2)], "k string, v bigint"), ["k"], validate=False))
    assert "FullOuter" not in text


def test_pruned_window_reads_only_its_folders_from_a_partitioned_table(spark):
    db = f"test_{uuid.uuid4().hex[:10]}"
    tables.create_namespace(spark, db, fresh_path(spark, "test-warehouse"))
    root = fresh_path(spark, "test-landing")
    land(raw_trips(spark), root)
    pipeline.ingest(spark, root, db, 2023, 2024)
    fact = tables.read_fact(spark, db)
    pruned = plan(trips_in_window(fact, *JAN, prune=True))
    assert "PartitionFilters: [((puYear#" in pruned and "(puMonth#" in pruned
    assert "PartitionFilters: [((puYear#" not in plan(trips_in_window(fact, *JAN))


def test_folder_months_reach_a_flat_scan(scanned_trips):
    text = plan(trips_in_window(scanned_trips, *JAN, prune=True))
    assert "GreaterThanOrEqual(puMonth,1)" in text or "EqualTo(puYear,2024)" in text


def test_whole_groups_filter_folders_by_literal_months(spark):
    import datetime as dt

    from faregrid.operators import summaries
    from faregrid.operators.window import trips_in_window, with_duration
    from faregrid.session import fresh_path
    from tests.fixtures import raw_trips
    path = fresh_path(spark, "test-partitioned")
    with_duration(raw_trips(spark)).write.partitionBy("puYear", "puMonth").parquet(path)
    trips = spark.read.parquet(path)
    window = trips_in_window(trips, dt.date(2024, 1, 1), dt.date(2024, 1, 31))
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        for name in ("total_fare_per_vendor_month", "cost_per_mile_month"):
            full = summaries.full_groups(name, trips, window)
            text = full._jdf.queryExecution().optimizedPlan().toString()
            assert "LeftSemi" not in text
            assert full.count() > 0
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
