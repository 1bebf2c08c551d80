"""Loading landed folders into the fact table and refreshing stored summaries, against real tables."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest
from pyspark.sql import functions as F

from faregrid.plans import pipeline
from faregrid.schemas import FACT_TRIPS, SPECS_BY_NAME
from faregrid.session import fresh_path
from faregrid.sources import tables
from tests.compare import assert_same_rows
from tests.fixtures import DURATIONS, JAN, land, raw_trips

D = dt.date


@pytest.fixture()
def landing(spark):
    root = fresh_path(spark, "test-landing")
    land(raw_trips(spark), root)
    return root


@pytest.fixture()
def db(spark):
    name = f"test_{uuid.uuid4().hex[:10]}"
    tables.create_namespace(spark, name, fresh_path(spark, "test-warehouse"))
    return name


def summary(spark, db, name):
    return tables.read_summary(spark, db, name, SPECS_BY_NAME[name]).collect()


def test_ingest_appends_rows_with_duration_and_folder_values(spark, landing, db):
    pipeline.ingest(spark, landing, db, 2023, 2024)
    fact = tables.read_fact(spark, db)
    assert fact.columns == [f.name for f in FACT_TRIPS.fields]
    got = sorted((r.fareAmount, r.tripDuration, r.puYear, r.puMonth) for r in fact.collect())
    assert got == sorted(zip([30.0, 3.0, 9.0, 6.0, 4.0, -5.0], DURATIONS, [2024] * 5 + [2023], [1, 1, 1, 2, 1, 12]))


def test_loading_twice_appends_twice_and_replace_keeps_one_copy(spark, landing, db):
    pipeline.ingest(spark, landing, db, 2023, 2024)
    pipeline.ingest(spark, landing, db, 2023, 2024)
    assert tables.read_fact(spark, db).count() == 12
    pipeline.ingest(spark, landing, db, 2023, 2024, mode="replace")
    assert tables.read_fact(spark, db).count() == 6


def test_replace_touches_only_the_loaded_years(spark, landing, db):
    pipeline.ingest(spark, landing, db, 2023, 2024)
    pipeline.ingest(spark, landing, db, 2024, 2024)
    pipeline.ingest(spark, landing, db, 2024, 2024, mode="replace")
    years = sorted(r.puYear for r in tables.read_fact(spark, db).collect())
    assert years == [2023] + [2024] * 5


def test_reversed_year_range_writes_nothing(spark, landing, db):
    pipeline.ingest(spark, landing, db, 2024, 2023)
    assert tables.read_fact(spark, db).count() == 0


def test_setup_is_idempotent_and_keeps_trips(spark, landing, db):
    pipeline.ingest(spark, landing, db, 2023, 2024)
    tables.create_fact(spark, db)
    tables.create_summaries(spark, db)
    tables.create_summaries(spark, db)
    assert tables.read_fact(spark, db).count() == 6
    tables.create_fact(spark, db, reset=True)
    assert tables.read_fact(spark, db).count() == 0


@pytest.fixture()
def loaded(spark, landing, db):
    pipeline.ingest(spark, landing, db, 2023, 2024)
    tables.create_summaries(spark, db)
    return db


def test_refresh_twice_repeats_null_vendor_rows_unless_null_safe(spark, loaded):
    pipeline.refresh(spark, loaded, *JAN)
    pipeline.refresh(spark, loaded, *JAN)
    assert len(summary(spark, loaded, "trips_per_vendor")) == 5
    pipeline.refresh(spark, loaded, *JAN, null_safe=True)
    assert len(summary(spark, loaded, "trips_per_vendor")) == 5
    assert len({tuple(r) for r in summary(spark, loaded, "trips_per_vendor")}) == 4


def test_null_safe_refresh_from_empty_is_idempotent(spark, loaded):
    pipeline.refresh(spark, loaded, *JAN, null_safe=True)
    first = summary(spark, loaded, "fare_per_mile_minute")
    pipeline.refresh(spark, loaded, *JAN, null_safe=True)
    assert_same_rows(summary(spark, loaded, "fare_per_mile_minute"), first)
    assert len(summary(spark, loaded, "trips_per_vendor")) == 4


def test_partial_month_replaces_the_month_unless_full_groups(spark, loaded):
    pipeline.refresh(spark, loaded, *JAN)
    pipeline.refresh(spark, loaded, D(2024, 1, 15), D(2024, 1, 15))
    assert_same_rows(summary(spark, loaded, "cost_per_mile_month"), [(2023, 12, -2.25), (2024, 1, 4.5)])
    pipeline.refresh(spark, loaded, D(2024, 1, 15), D(2024, 1, 15), full_groups=True)
    assert_same_rows(summary(spark, loaded, "cost_per_mile_month"), [(2023, 12, -2.25), (2024, 1, 4.0)])


def test_all_time_speed_holds_the_last_window_unless_full_groups(spark, loaded):
    feb = (D(2024, 2, 1), D(2024, 2, 29))
    pipeline.refresh(spark, loaded, *JAN, names=("avg_speed_per_zone_pair",))
    pipeline.refresh(spark, loaded, *feb, names=("avg_speed_per_zone_pair",))
    got = {(r.puLocationId, r.doLocationId): r.avg_speed_mph for r in summary(spark, loaded, "avg_speed_per_zone_pair")}
    assert got[("1", "2")] == pytest.approx(400.0)
    pipeline.refresh(spark, loaded, *feb, names=("avg_speed_per_zone_pair",), full_groups=True)
    got = {(r.puLocationId, r.doLocationId): r.avg_speed_mph for r in summary(spark, loaded, "avg_speed_per_zone_pair")}
    assert got[("1", "2")] == pytest.approx(733.349334, rel=1e-6)


def test_empty_window_changes_no_table(spark, loaded):
    pipeline.refresh(spark, loaded, *JAN)
    before = {n: summary(spark, loaded, n) for n in SPECS_BY_NAME}
    location = tables.table_location(spark, tables.qualified(loaded, "trips_per_vendor"))
    pipeline.refresh(spark, loaded, D(2024, 2, 1), D(2024, 1, 1))
    assert tables.table_location(spark, tables.qualified(loaded, "trips_per_vendor")) == location
    for name, rows in before.items():
        assert_same_rows(summary(spark, loaded, name), rows)


def test_failed_write_leaves_the_stored_rows_readable(spark, loaded):
    pipeline.refresh(spark, loaded, *JAN)
    for name, failing in (("trips_per_vendor", tables.replace_months), ("avg_speed_per_zone_pair", tables.replace_summary)):
        spec = SPECS_BY_NAME[name]
        before = summary(spark, loaded, name)
        broken = spark.range(3).selectExpr(*[
            f"CAST(IF(id < 9, raise_error('write stopped'), NULL) AS {f.dataType.simpleString()}) AS {f.name}"
            for f in spec.schema.fields])
        with pytest.raises(Exception, match="write stopped"):
            failing(spark, loaded, name, broken, spec)
        assert_same_rows(summary(spark, loaded, name), before)


def test_day_keyed_tables_rewrite_only_the_months_a_refresh_touches(spark, loaded):
    name = tables.qualified(loaded, "yellow_taxi_trips_by_hour")
    pipeline.refresh(spark, loaded, *JAN, names=("yellow_taxi_trips_by_hour",))
    pipeline.refresh(spark, loaded, D(2024, 2, 1), D(2024, 2, 29), names=("yellow_taxi_trips_by_hour",))
    locations = {r.partition: r for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}
    assert set(locations) == {"trip_month=202401", "trip_month=202402"}
    january = spark.sql(f"DESCRIBE FORMATTED {name} PARTITION (trip_month = 202401)").collect()
    january_location = next(r.data_type for r in january if r.col_name == "Location")
    pipeline.refresh(spark, loaded, D(2024, 2, 1), D(2024, 2, 29), names=("yellow_taxi_trips_by_hour",))
    january = spark.sql(f"DESCRIBE FORMATTED {name} PARTITION (trip_month = 202401)").collect()
    assert next(r.data_type for r in january if r.col_name == "Location") == january_location
    assert spark.table(name).columns[-1] == "trip_month"
    assert summary(spark, loaded, "yellow_taxi_trips_by_hour")[0].__fields__ == ["trip_date", "pickup_hour",
                                                                                 "trip_count"]


def test_daily_load_runs_the_refresh_after_the_load(spark, landing, db):
    pipeline.daily_load(spark, landing, db, 2023, 2024, *JAN)
    assert_same_rows(summary(spark, db, "yellow_taxi_trips_by_hour"),
                     [(D(2024, 1, 1), 0, 2), (D(2024, 1, 15), 12, 2), (D(2024, 1, 31), 23, 1)])
    sizes = dict(tables.summary_sizes(spark, db).collect())
    assert sizes == {"yellow_taxi_trips_by_hour": 3, "trips_per_vendor": 4, "popular_pickup_zones": 4,
                     "single_vs_group_rides": 5, "total_fare_per_vendor_month": 4, "tip_fraction_per_day_vendor": 4,
                     "cost_per_mile_month": 2, "fare_per_mile_minute": 4, "avg_speed_per_zone_pair": 2}


def test_pruned_refresh_reads_only_window_folders(spark, loaded):
    pipeline.refresh(spark, loaded, *JAN, prune=True, names=("total_fare_per_vendor_month",))
    assert_same_rows(summary(spark, loaded, "total_fare_per_vendor_month"),
                     [(None, 2024, 1, 4.0), ("V1", 2024, 1, 33.0), ("V2", 2024, 1, 9.0)])


def test_arguments_are_typed(spark, db):
    with pytest.raises(TypeError):
        pipeline.ingest(spark, "unused", db, "2014", 2014)
    with pytest.raises(TypeError):
        pipeline.refresh(spark, db, "2024-01-01", D(2024, 1, 31))
    with pytest.raises(ValueError):
        pipeline.ingest(spark, "unused", db, 2014, 2014, mode="merge")


def test_an_empty_summary_takes_new_groups_without_looking_for_old_ones(spark, db):
    spec = SPECS_BY_NAME["trips_per_vendor"]
    tables.create_summary(spark, db, spec)
    fresh = spark.createDataFrame([("1", D(2024, 1, 1), 3)], spec.schema)
    keys = fresh.withColumn("vendorID", F.raise_error(F.lit("keys were computed")).cast("string"))
    pipeline.replace_groups(spark, db, spec.name, spec, keys, fresh)
    assert len(summary(spark, db, spec.name)) == 1


def test_command_line_loads_and_refreshes(spark, landing, db):
    from faregrid.__main__ import main
    main(["daily-load", "--db", db, "--root", landing, "--first-year", "2023", "--last-year", "2024",
          "--start", "2024-01-01", "--end", "2024-01-31", "--null-safe", "--in-memory-catalog"])
    assert len(summary(spark, db, "trips_per_vendor")) == 4


def test_command_line_sets_up_and_reports_usage(spark, data_root, capsys):
    from faregrid.__main__ import main
    name = f"test_{uuid.uuid4().hex[:10]}"
    main(["setup", "--db", name, "--location", fresh_path(spark, "test-warehouse"), "--in-memory-catalog"])
    assert spark.table(f"{name}.trips_per_vendor").count() == tables.read_fact(spark, name).count() == 0
    for table in ("billing_usage", "run_timeline"):
        spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet").createOrReplaceTempView(table)
    main(["usage-report", "--usage", "billing_usage", "--timeline", "run_timeline", "--profile", "batch_aggr", "--in-memory-catalog"])
    assert "elapsed_run_minutes" in capsys.readouterr().out


def test_command_line_refuses_a_catalog_that_forgets_the_tables(tmp_path):
    import os
    import pathlib
    import subprocess
    import sys
    home = str(pathlib.Path(pipeline.__file__).parents[2])
    done = subprocess.run([sys.executable, "-m", "faregrid", "setup", "--db", "taxi"], cwd=tmp_path, capture_output=True, text=True,
                          timeout=120, env={**os.environ, "PYTHONPATH": home})
    assert done.returncode == 1 and "--metastore" in done.stderr
    assert not [p for p in tmp_path.rglob("*") if p.is_file()]


def test_a_cluster_needs_a_shared_checkpoint_folder():
    from types import SimpleNamespace

    from faregrid.session import shared_root
    conf = {"spark.sql.warehouse.dir": "/tmp/warehouse"}
    session = SimpleNamespace(conf=conf, sparkContext=SimpleNamespace(master="yarn"))
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_root(session)


def test_a_null_safe_rerun_of_all_summaries_changes_nothing(spark, data_root):
    from faregrid.plans.jobs import refresh_all_null_safe
    rows = refresh_all_null_safe(spark, f"{data_root}/odd")
    first, second = (rows.where(F.col("refresh") == n).drop("refresh").collect() for n in (1, 2))
    assert {r.summary for r in first} == set(SPECS_BY_NAME)
    assert_same_rows(second, first)


def test_failed_replace_leaves_the_year_as_it_was(spark, landing, db):
    from faregrid.operators.window import with_duration
    pipeline.ingest(spark, landing, db, 2023, 2024)
    before = tables.read_fact(spark, db).collect()
    broken = with_duration(raw_trips(spark)).withColumn(
        "fareAmount", F.expr("CAST(raise_error('load stopped') AS DOUBLE)"))
    with pytest.raises(Exception, match="load stopped"):
        tables.write_trips(spark, broken, db, mode="replace", years=[2024])
    assert_same_rows(tables.read_fact(spark, db).collect(), before)
    pipeline.ingest(spark, landing, db, 2024, 2024, mode="replace")
    assert_same_rows(tables.read_fact(spark, db).collect(), before)


def test_append_after_replace_adds_to_the_switched_partitions(spark, landing, db):
    pipeline.ingest(spark, landing, db, 2023, 2024)
    pipeline.ingest(spark, landing, db, 2024, 2024, mode="replace")
    pipeline.ingest(spark, landing, db, 2024, 2024)
    years = sorted(r.puYear for r in tables.read_fact(spark, db).collect())
    assert years == [2023] + [2024] * 10
    pipeline.ingest(spark, landing, db, 2024, 2024, mode="replace")
    assert tables.read_fact(spark, db).count() == 6


def test_a_window_without_trips_leaves_every_table_on_its_snapshot(spark, loaded):
    pipeline.refresh(spark, loaded, *JAN)
    name = tables.qualified(loaded, "avg_speed_per_zone_pair")
    location = tables.table_location(spark, name)
    pipeline.refresh(spark, loaded, D(2030, 1, 1), D(2030, 1, 31))
    assert tables.table_location(spark, name) == location


def _months(trips, *months):
    from faregrid.operators.window import with_duration
    return with_duration(trips.where(F.col("puYear") == 2024).limit(4)).crossJoin(
        trips.sparkSession.createDataFrame([(m,) for m in months], "m int")).withColumn("puMonth", F.col("m")).drop("m")


def test_append_does_not_bring_back_rows_of_a_dropped_month(spark, db):
    tables.create_fact(spark, db)
    trips = raw_trips(spark)
    n = _months(trips, 1).count()
    tables.write_trips(spark, _months(trips, 1, 2), db)
    tables.write_trips(spark, _months(trips, 1), db, mode="replace", years=[2024])
    tables.write_trips(spark, _months(trips, 2), db, mode="replace", years=[2024])
    tables.write_trips(spark, _months(trips, 1), db)
    found = {r.puMonth: r["count"] for r in tables.read_fact(spark, db).groupBy("puMonth").count().collect()}
    assert found == {1: n, 2: n}


def test_replacing_a_year_with_no_rows_empties_it(spark, landing, db):
    pipeline.ingest(spark, landing, db, 2023, 2024)
    tables.write_trips(spark, _months(raw_trips(spark), 1).where("false"), db, mode="replace", years=[2024])
    assert {r.puYear for r in tables.read_fact(spark, db).collect()} == {2023}


def test_registered_folder_of_a_batch_load_shows_its_rows(spark, landing, db):
    from faregrid.operators.window import with_duration
    path = fresh_path(spark, "test-fact")
    with_duration(raw_trips(spark)).write.partitionBy("puYear", "puMonth").parquet(path)
    tables.register_fact(spark, db, path)
    assert tables.read_fact(spark, db).count() == raw_trips(spark).count()


@pytest.mark.parametrize("mode", ["append", "replace"])
def test_loading_into_a_stream_fed_table_is_refused(spark, landing, db, mode):
    from faregrid.streaming.ingest import stream_ingest
    path = fresh_path(spark, "test-fact")
    stream_ingest(spark, landing, path, fresh_path(spark, "test-checkpoint")).awaitTermination()
    tables.register_fact(spark, db, path)
    before = tables.read_fact(spark, db).count()
    with pytest.raises(ValueError, match="stream"):
        pipeline.ingest(spark, landing, db, 2024, 2024, mode=mode)
    assert before == tables.read_fact(spark, db).count() > 0


def test_open_ended_window_includes_all_later_trips(spark, landing, db):
    pipeline.ingest(spark, landing, db, 2023, 2024)
    pipeline.refresh(spark, db, D(2000, 1, 1), D.max)
    assert summary(spark, db, "trips_per_vendor")
