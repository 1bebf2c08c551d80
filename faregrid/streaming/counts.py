"""Running trip counts kept current in a summary table while trips stream in.

The counts are a streaming aggregation whose state lives in the checkpoint.
In ``update`` mode every micro-batch emits the keys whose running count
changed, with the whole count so far; those rows are upserted into the table,
rewriting only the months they fall in.
Because an emitted count is absolute, replaying a micro-batch after a failure
writes the same values again, so the table never double-counts. There is no
watermark: a late trip updates its day however late it lands. The state holds
one row per key (day and hour, or vendor and day), which grows with the
calendar, not with the number of trips, and every micro-batch reaches it
already partially aggregated per task. A few state partitions therefore
suffice at any data volume; their number is fixed when a checkpoint is first
used (``state_partitions``, default :data:`STATE_PARTITIONS`).
"""

from __future__ import annotations

import threading

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from faregrid.functions import utc_date, utc_hour_of_day
from faregrid.plans.pipeline import upsert_stored
from faregrid.schemas import BY_HOUR, PER_VENDOR, PICKUP, SummarySpec, conform
from faregrid.sources import tables
from faregrid.sources.landing import read_landing_stream


#: State partitions of a new count stream.
STATE_PARTITIONS = 16
_START_LOCK = threading.Lock()


def _start(counts: DataFrame, spark: SparkSession, db: str, table: str, spec: SummarySpec, checkpoint: str,
           null_safe: bool, available_now: bool, processing_time: str | None,
           state_partitions: int | None) -> StreamingQuery:
    tables.create_summary(spark, db, spec, table)
    written: list[str] = []
    serving: dict = {}

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        result = upsert_stored(spark, db, table, spec, conform(batch, spec.schema), null_safe=null_safe)
        if result is None:
            return
        path, months = result
        written.append(path)
        if months is None:
            serving.clear()
            months = ["*"]
        serving.update(dict.fromkeys(months, path))
        # Every batch writes a new snapshot. Snapshots this run wrote are
        # retired once they serve no month and two newer ones exist, so a
        # long-running stream keeps a bounded number of folders while readers
        # of the previous version can finish.
        keep = set(written[-2:]) | set(serving.values())
        for old in [p for p in written if p not in keep]:
            tables.remove_snapshot(spark, old)
            written.remove(old)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(upsert_batch)
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    # A stateful query takes its partition count from the session when its
    # checkpoint is new (later restarts reuse the recorded count); the query
    # copies the session settings when it starts, so the value is set just for that.
    with _START_LOCK:
        previous = spark.conf.get("spark.sql.shuffle.partitions")
        spark.conf.set("spark.sql.shuffle.partitions", str(state_partitions or STATE_PARTITIONS))
        try:
            return writer.start()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", previous)


def stream_trips_by_hour(spark: SparkSession, landing_root: str, db: str, checkpoint: str, *,
                         table: str = BY_HOUR.name, available_now: bool = True,
                         max_files_per_trigger: int | None = None, processing_time: str | None = None,
                         state_partitions: int | None = None) -> StreamingQuery:
    """Keep trips per UTC pick-up day and hour of day current in ``db.table``.

    Every landed row with a pick-up counts, whatever its folder, date or arrival order.
    """
    trips = read_landing_stream(spark, landing_root, max_files_per_trigger).where(F.col(PICKUP).isNotNull())
    counts = trips.groupBy(utc_date(PICKUP).alias("trip_date"),
                           utc_hour_of_day(PICKUP).alias("pickup_hour")).agg(F.count(F.lit(1)).alias("trip_count"))
    return _start(counts, spark, db, table, BY_HOUR, checkpoint, False, available_now, processing_time,
                  state_partitions)


def stream_trips_per_vendor(spark: SparkSession, landing_root: str, db: str, checkpoint: str, *,
                            table: str = PER_VENDOR.name, available_now: bool = True,
                            max_files_per_trigger: int | None = None, processing_time: str | None = None,
                            state_partitions: int | None = None) -> StreamingQuery:
    """Keep trips per vendor and UTC pick-up day current in ``db.table`` by null-safe upserts.

    Every stored row of a streamed key, NULL vendor included, takes the key's
    running count over all streamed trips; keys not yet stored are added once;
    other stored rows stay as they are.
    """
    trips = read_landing_stream(spark, landing_root, max_files_per_trigger).where(F.col(PICKUP).isNotNull())
    counts = trips.groupBy("vendorID", utc_date(PICKUP).alias("trip_date")).agg(
        F.count(F.lit(1)).alias("trip_count"))
    return _start(counts, spark, db, table, PER_VENDOR, checkpoint, True, available_now, processing_time,
                  state_partitions)
