"""Continuous load of landed trip files into a partitioned fact folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from faregrid.operators.window import with_duration
from faregrid.schemas import FACT_PARTITIONS
from faregrid.sources import loads, tables
from faregrid.sources.landing import read_landing_stream


def stream_ingest(spark: SparkSession, landing_root: str, fact_path: str, checkpoint: str, *,
                  available_now: bool = True, max_files_per_trigger: int | None = None,
                  processing_time: str | None = None) -> StreamingQuery:
    """Start loading every new landed file into ``fact_path``, partitioned by ``(puYear, puMonth)``.

    Rows keep their landed folder, late ones included, and gain
    ``tripDuration``. The Parquet file sink records each committed micro-batch
    in ``<fact_path>/_spark_metadata`` and the files it has consumed in
    ``checkpoint``: after a stop or a lost executor the query resumes where it
    left off, no file is read twice, and readers of ``fact_path`` see only
    committed files. The folder must therefore be written by this stream only.

    ``available_now=True`` processes what has landed and stops; otherwise the
    query runs every ``processing_time`` (default: as fast as files arrive).
    """
    rows = with_duration(read_landing_stream(spark, landing_root, max_files_per_trigger))
    writer = (rows.writeStream.format("parquet").partitionBy(*FACT_PARTITIONS)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(fact_path)


def stream_into_database(spark: SparkSession, landing_root: str, db: str, checkpoint: str, *, available_now: bool = True,
                         max_files_per_trigger: int | None = None, processing_time: str | None = None) -> StreamingQuery:
    """Start loading every new landed file into the fact table of ``db``, which batch loads may write to as well.

    Each micro-batch is a recorded load (:mod:`faregrid.sources.loads`) named by the stream's checkpoint and the batch's
    number. One that is replayed after a failure is therefore added once, and no log grows with every file of the table.
    ``checkpoint`` must be new for a new stream; the other arguments are those of :func:`stream_ingest`.
    """
    tables.create_namespace(spark, db)
    tables.writable_fact(spark, db)
    writer = read_landing_stream(spark, landing_root, max_files_per_trigger).writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda batch, number: load_batch(spark, db, batch, f"{checkpoint}#{number}"))
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def load_batch(spark: SparkSession, db: str, batch: DataFrame, name: str) -> None:
    """Add a micro-batch of landed trips to the fact table, unless a batch of that ``name`` has been added before."""
    loads.finish(spark, db)
    if name not in loads.loaded_files(spark, db):
        loads.append(spark, db, with_duration(batch), [name])
