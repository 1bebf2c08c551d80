"""A database found again from its folder, written by several at once, kept in line with changed trips, and cleaned up."""

from __future__ import annotations

import datetime as dt
import random
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

import pytest
from pyspark.sql import functions as F

from faregrid.operators.summaries import summarize
from faregrid.operators.window import trips_in_window, with_duration
from faregrid.plans import jobs, pipeline
from faregrid.schemas import FACT_TRIPS, PICKUP, SPECS_BY_NAME, VENDOR_MONTH_FARES
from faregrid.session import fresh_path
from faregrid.sources import tables, versions
from tests.compare import assert_same_rows
from tests.fixtures import JAN, land, raw_trips

FEB = (dt.date(2024, 2, 1), dt.date(2024, 2, 29))


@pytest.fixture
def db(spark):
    return jobs.fresh_database(spark)


def nine_summaries(trips):
    """All rows of the nine summaries of ``trips``, computed at once."""
    trips = trips.where(F.col(PICKUP).isNotNull())
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), [
        summarize(name, trips).withColumn("summary", F.lit(name)) for name in SPECS_BY_NAME]).select(jobs.REFRESHED_COLUMNS)


def test_a_database_is_found_again_from_its_folder(spark, db):
    root = fresh_path(spark, "landing")
    land(raw_trips(spark), root)
    tables.create_summaries(spark, db)
    pipeline.daily_load(spark, root, db, 2023, 2024, *JAN)
    folder, again = tables.database_location(spark, db), f"again_{uuid.uuid4().hex[:8]}"
    assert len(tables.open_database(spark, again, folder)) == 10
    for name in ("yellow_taxi_trips", *SPECS_BY_NAME):
        assert_same_rows(spark.table(f"{again}.{name}").collect(), spark.table(f"{db}.{name}").collect())
    # What one session stores, the other sees once it opens the database again.
    pipeline.daily_load(spark, root, again, 2024, 2024, *FEB, mode="replace")
    tables.open_database(spark, db, folder)
    assert_same_rows(jobs.stored_summaries(spark, db).collect(), jobs.stored_summaries(spark, again).collect())
    assert spark.table(f"{db}.yellow_taxi_trips").count() == 6
    with pytest.raises(ValueError, match="lies in"):
        tables.open_database(spark, db, fresh_path(spark, "elsewhere"))


def test_tables_of_a_catalog_alone_are_taken_over(spark, db):
    """Tables created before versions were stored keep their rows when they are next written."""
    path = fresh_path(spark, "old")
    with_duration(raw_trips(spark)).write.partitionBy("puYear", "puMonth").parquet(path)
    columns = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in FACT_TRIPS)
    spark.sql(f"CREATE TABLE {db}.yellow_taxi_trips ({columns}) USING parquet PARTITIONED BY (puYear, puMonth) LOCATION '{path}'")
    spark.sql(f"ALTER TABLE {db}.yellow_taxi_trips RECOVER PARTITIONS")
    tables.write_trips(spark, with_duration(raw_trips(spark)), db)
    assert tables.read_fact(spark, db).count() == 12


def test_versions_of_many_writers_hold_all_their_changes(spark):
    root = fresh_path(spark, "versions")
    with ThreadPoolExecutor(8) as pool:
        list(pool.map(lambda i: versions.commit(spark, root, "t", {f"m={i}": f"{root}/{i}"}), range(24)))
    last = versions.newest(spark, root, "t")
    assert last.number == 24 and last.folders == {f"m={i}": f"{root}/{i}" for i in range(24)}
    versions.commit(spark, root, "t", {"m=1": None, "m=2": "s3a://elsewhere/2"}, seen=last)
    with pytest.raises(versions.OutdatedVersionError):
        versions.commit(spark, root, "t", {"m=2": f"{root}/x"}, seen=last)
    assert versions.newest(spark, root, "t").folders["m=2"] == "s3a://elsewhere/2"


def test_two_refreshes_of_one_table_keep_each_others_rows(spark, db, monkeypatch):
    name, trips = VENDOR_MONTH_FARES.name, with_duration(raw_trips(spark))
    tables.create_summaries(spark, db)
    switch, interrupted = tables.replace_summary, []

    def after_another(*args, **kwargs):
        if not interrupted:  # February is stored while January's merged rows are about to be
            interrupted.append(True)
            pipeline.refresh_summary(spark, db, name, trips, *FEB)
        return switch(*args, **kwargs)

    monkeypatch.setattr(tables, "replace_summary", after_another)
    pipeline.refresh_summary(spark, db, name, trips, *JAN)
    months = {(r.puYear, r.puMonth) for r in tables.read_summary(spark, db, name, VENDOR_MONTH_FARES).collect()}
    assert months == {(2023, 12), (2024, 1), (2024, 2)}


def test_nine_summaries_read_the_trips_twice(spark, db):
    tables.create_summaries(spark, db)
    scans, trips = spark.sparkContext.accumulator(0), with_duration(raw_trips(spark)).coalesce(1)

    def counted(batches):
        scans.add(1)
        yield from batches

    pipeline.refresh(spark, db, *JAN, trips=trips.mapInArrow(counted, trips.schema))
    assert scans.value == 2
    window = trips.where((F.col(PICKUP) >= "2024-01-01") & (F.col(PICKUP) < "2024-02-01"))
    assert_same_rows(jobs.stored_summaries(spark, db).collect(), nine_summaries(window).collect())


def test_clean_up_removes_only_what_no_table_reads(spark, db):
    trips, files = with_duration(raw_trips(spark)), versions.Files(spark)
    root = tables.database_location(spark, db)
    tables.write_trips(spark, trips, db)
    tables.write_trips(spark, trips, db, mode="replace", years=[2024])
    for window in (JAN, JAN, FEB):
        pipeline.refresh(spark, db, *window, null_safe=True)
    # Files of another run in the database's folder, and a folder beside it.
    spark.range(3).coalesce(1).write.parquet(f"{root}/yellow_taxi_trips/of-another-run")
    spark.range(3).coalesce(1).write.parquet(f"{root}-beside")
    before = {name: spark.table(f"{db}.{name}").collect() for name in ("yellow_taxi_trips", *SPECS_BY_NAME)}
    first = {table: (removed, left) for table, removed, left in tables.clean_up(spark, db)}
    assert first.keys() == before.keys() and all(removed > 0 for removed, _ in first.values())
    assert {table: left for table, (_, left) in first.items() if left} == {"yellow_taxi_trips": 1}
    assert not any(removed for _, removed, _ in tables.clean_up(spark, db))
    assert len(files.data_files(f"{root}-beside")) == 1
    for name, rows in before.items():
        spark.sql(f"REFRESH TABLE {db}.{name}")
        assert_same_rows(spark.table(f"{db}.{name}").collect(), rows)
