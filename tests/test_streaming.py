"""Streaming load and running counts survive a stop and restart without loss or double counting."""

from __future__ import annotations

import datetime as dt
import uuid

from faregrid.operators import summaries as A
from faregrid.operators.window import with_duration
from faregrid.plans import jobs
from faregrid.schemas import PER_VENDOR
from faregrid.session import fresh_path
from faregrid.sources import tables
from faregrid.streaming.counts import stream_trips_by_hour, stream_trips_per_vendor
from faregrid.streaming.ingest import load_batch, stream_ingest, stream_into_database
from tests.compare import assert_same_rows
from tests.fixtures import land, raw_trips

D = dt.date


def waves(spark):
    trips = raw_trips(spark)
    return trips.where("puMonth = 1"), trips.where("puMonth <> 1")


def new_db(spark):
    name = f"test_{uuid.uuid4().hex[:10]}"
    tables.create_namespace(spark, name, fresh_path(spark, "test-warehouse"))
    return name


def test_stream_ingest_resumes_without_loss_or_duplicates(spark):
    root, fact, checkpoint = (fresh_path(spark, p) for p in ("landing", "fact", "checkpoint"))
    first, second = waves(spark)
    land(first, root)
    stream_ingest(spark, root, fact, checkpoint).awaitTermination()
    assert spark.read.parquet(fact).count() == 4
    land(second, root)
    stream_ingest(spark, root, fact, checkpoint).awaitTermination()
    stream_ingest(spark, root, fact, checkpoint).awaitTermination()
    loaded = with_duration(spark.read.parquet(fact))
    assert_same_rows(loaded.collect(), with_duration(raw_trips(spark)).collect())


def test_running_counts_include_late_rows_once(spark):
    root, checkpoint = fresh_path(spark, "landing"), fresh_path(spark, "checkpoint")
    db = new_db(spark)
    first, second = waves(spark)
    land(first, root)
    stream_trips_by_hour(spark, root, db, checkpoint).awaitTermination()
    land(second, root)
    stream_trips_by_hour(spark, root, db, checkpoint).awaitTermination()
    stream_trips_by_hour(spark, root, db, checkpoint).awaitTermination()
    expected = A.yellow_taxi_trips_by_hour(with_duration(raw_trips(spark))).collect()
    assert_same_rows(tables.read_summary(spark, db, "yellow_taxi_trips_by_hour", A.S.BY_HOUR).collect(), expected)


def test_streamed_vendor_counts_upsert_null_safely_into_stored_rows(spark):
    root, checkpoint = fresh_path(spark, "landing"), fresh_path(spark, "checkpoint")
    db = new_db(spark)
    stored = spark.createDataFrame(
        [(None, D(2024, 1, 15), 7), (None, D(2024, 1, 15), 8), ("V9", D(2020, 1, 1), 3), ("V1", D(2024, 1, 1), 1)],
        PER_VENDOR.schema)
    tables.create_summary(spark, db, PER_VENDOR, "counts", initial=stored)
    first, second = waves(spark)
    land(first, root)
    stream_trips_per_vendor(spark, root, db, checkpoint, table="counts").awaitTermination()
    land(second, root)
    stream_trips_per_vendor(spark, root, db, checkpoint, table="counts").awaitTermination()
    got = tables.read_summary(spark, db, "counts", PER_VENDOR).collect()
    assert_same_rows(got, [(None, D(2024, 1, 15), 1), (None, D(2024, 1, 15), 1), ("V9", D(2020, 1, 1), 3),
                           ("V1", D(2024, 1, 1), 2), ("V1", D(2024, 1, 15), 1), ("V2", D(2024, 1, 31), 1),
                           ("V2", D(2024, 2, 1), 1)])


def test_stream_fed_folder_serves_as_the_fact_table_of_a_refresh(spark):
    from faregrid.plans import pipeline
    from tests.fixtures import JAN
    root, fact, checkpoint = (fresh_path(spark, p) for p in ("landing", "fact", "checkpoint"))
    land(raw_trips(spark), root)
    stream_ingest(spark, root, fact, checkpoint).awaitTermination()
    db = new_db(spark)
    tables.register_fact(spark, db, fact)
    pipeline.refresh(spark, db, *JAN, names=("yellow_taxi_trips_by_hour",))
    assert_same_rows(tables.read_summary(spark, db, "yellow_taxi_trips_by_hour", A.S.BY_HOUR).collect(),
                     [(D(2024, 1, 1), 0, 2), (D(2024, 1, 15), 12, 2), (D(2024, 1, 31), 23, 1)])


def test_a_long_stream_keeps_a_bounded_number_of_snapshots(spark):
    import glob
    root, checkpoint = fresh_path(spark, "landing"), fresh_path(spark, "checkpoint")
    db = new_db(spark)
    trips = raw_trips(spark)
    tables.create_summary(spark, db, A.S.BY_HOUR)
    folder = tables.table_location(spark, f"{db}.yellow_taxi_trips_by_hour").replace("file:", "").rsplit("/", 1)[0]
    before = len(glob.glob(folder + "/snapshot-*"))
    for month in (1, 2, 12, 1, 2):
        land(trips.where(f"puMonth = {month}"), root)
    stream_trips_by_hour(spark, root, db, checkpoint, max_files_per_trigger=1).awaitTermination()
    months = spark.table(f"{db}.yellow_taxi_trips_by_hour").select("trip_month").distinct().count()
    assert len(glob.glob(folder + "/snapshot-*")) - before <= months + 2
    doubled = trips.unionByName(trips.where("puMonth IN (1, 2)"))
    expected = A.yellow_taxi_trips_by_hour(with_duration(doubled)).collect()
    assert_same_rows(tables.read_summary(spark, db, "yellow_taxi_trips_by_hour", A.S.BY_HOUR).collect(), expected)


def _forget_last_commit(checkpoint: str) -> None:
    """Drop the newest commit marker of a checkpoint this test wrote, as if the query died before committing."""
    import glob
    import os
    commits = sorted(glob.glob(checkpoint.replace("file:", "") + "/commits/[0-9]*"), key=lambda p: int(p.rsplit("/", 1)[1]))
    folder, batch = commits[-1].rsplit("/", 1)
    os.remove(commits[-1])
    if os.path.exists(f"{folder}/.{batch}.crc"):
        os.remove(f"{folder}/.{batch}.crc")


def test_a_replayed_batch_loads_and_counts_nothing_twice(spark):
    root, fact, load_ckpt, count_ckpt = (fresh_path(spark, p) for p in ("landing", "fact", "ckpt", "ckpt"))
    db = new_db(spark)
    land(raw_trips(spark), root)
    stream_ingest(spark, root, fact, load_ckpt).awaitTermination()
    stream_trips_by_hour(spark, root, db, count_ckpt).awaitTermination()
    _forget_last_commit(load_ckpt)
    _forget_last_commit(count_ckpt)
    stream_ingest(spark, root, fact, load_ckpt).awaitTermination()
    stream_trips_by_hour(spark, root, db, count_ckpt).awaitTermination()
    trips = with_duration(raw_trips(spark))
    assert_same_rows(with_duration(spark.read.parquet(fact)).collect(), trips.collect())
    assert_same_rows(tables.read_summary(spark, db, "yellow_taxi_trips_by_hour", A.S.BY_HOUR).collect(),
                     A.yellow_taxi_trips_by_hour(trips).collect())


def test_a_stream_and_batch_loads_share_the_fact_table(spark, monkeypatch):
    """A replayed micro-batch adds nothing, and the table needs no log of the stream's files."""
    root, checkpoint, db = fresh_path(spark, "landing"), fresh_path(spark, "checkpoint"), jobs.fresh_database(spark)
    land(raw_trips(spark).where("puYear = 2023"), root)
    stream_into_database(spark, root, db, checkpoint).awaitTermination()
    tables.write_trips(spark, with_duration(raw_trips(spark)).where("puMonth = 2"), db)
    land(raw_trips(spark).where("puYear = 2024"), root)
    stream_into_database(spark, root, db, checkpoint).awaitTermination()
    assert tables.read_fact(spark, db).count() == 7
    load_batch(spark, db, raw_trips(spark), f"{checkpoint}#1")
    assert tables.read_fact(spark, db).count() == 7
    load_batch(spark, db, raw_trips(spark), f"{checkpoint}#2")
    assert tables.read_fact(spark, db).count() == 13
    assert not any("_spark_metadata" in path for path in tables.read_fact(spark, db).inputFiles())
