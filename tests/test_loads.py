"""Loads that can be repeated, stopped and run at once; files with changed layouts; compaction."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from faregrid.operators.window import with_duration
from faregrid.plans import jobs, pipeline
from faregrid.session import fresh_path
from faregrid.sources import tables
from tests.compare import assert_same_rows
from tests.fixtures import land, raw_trips


@pytest.fixture
def db(spark):
    return jobs.fresh_database(spark)


@pytest.fixture
def landing(spark):
    root = fresh_path(spark, "landing")
    land(raw_trips(spark), root)
    return root


def load(spark, landing, db, **options):
    pipeline.ingest(spark, landing, db, 2023, 2024, mode="new", **options)
    return tables.read_fact(spark, db).count()


def test_each_landed_file_is_loaded_once(spark, landing, db):
    assert [load(spark, landing, db) for _ in range(2)] == [6, 6]
    land(raw_trips(spark).where("puYear = 2024 AND puMonth = 2"), landing)  # one more file in a folder already loaded
    assert [load(spark, landing, db) for _ in range(2)] == [7, 7]
    # Other modes count as having read the files too.
    pipeline.ingest(spark, landing, db, 2023, 2024, mode="replace")
    assert load(spark, landing, db) == 7
    assert_same_rows(tables.read_fact(spark, db).collect(), with_duration(raw_trips(spark)).unionByName(
        with_duration(raw_trips(spark)).where("puYear = 2024 AND puMonth = 2")).collect())


def test_years_with_other_columns_load_together(spark, db):
    root, trips = fresh_path(spark, "landing"), raw_trips(spark)
    land(trips.where("puYear = 2024"), root)
    old = trips.where("puYear = 2023").drop("extra").withColumns({"passengerCount": F.col("passengerCount").cast("double"), "ehailFee": F.lit(1.5)})
    old.select(*[F.col(c).alias(c.lower() if not c.startswith("pu") else c) for c in reversed(old.columns)]).write.mode("append").partitionBy(
        "puYear", "puMonth").parquet(root)
    assert load(spark, root, db, changed_layouts=True) == 6
    assert_same_rows(tables.read_fact(spark, db).collect(), with_duration(trips).collect())


def test_compaction_keeps_rows_and_is_done_once(spark, db):
    trips = with_duration(raw_trips(spark))
    for _ in range(3):
        tables.write_trips(spark, trips.repartition(4), db)
    before = tables.read_fact(spark, db).collect()
    found = tables.compact_fact(spark, db)
    assert all(old > 1 and new == 1 for _, old, new in found) and len(found) == 3
    assert_same_rows(tables.read_fact(spark, db).collect(), before)
    folders = tables.current_version(spark, db, "yellow_taxi_trips").folders
    assert all(old == new == 1 for _, old, new in tables.compact_fact(spark, db))
    assert tables.current_version(spark, db, "yellow_taxi_trips").folders == folders


def test_compaction_sorts_in_small_pieces(spark, db, monkeypatch):
    monkeypatch.setattr(tables, "SORTED_BYTES", 4 << 10)
    trips = with_duration(raw_trips(spark)).crossJoin(spark.range(500).select(F.col("id").cast("double").alias("miles")))
    trips = trips.withColumn("tripDistance", F.col("miles")).drop("miles")
    tables.write_trips(spark, trips.repartition(4), db)
    assert all(old > 1 and new == 1 for _, old, new in tables.compact_fact(spark, db))
    assert_same_rows(tables.read_fact(spark, db).collect(), trips.collect())
    tables.clean_up(spark, db)
    assert all(n == left == 0 for _, n, left in tables.clean_up(spark, db))
