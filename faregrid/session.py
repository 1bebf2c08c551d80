"""Spark session settings the library is tuned for, and where it may write."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

#: Settings every faregrid job relies on or benefits from.
#: UTC pins the time zone of displayed timestamps; the library's own date and
#: hour buckets are computed from epoch microseconds and do not depend on it.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Timestamps written as INT64 micros keep min/max statistics, so pickup
    # range filters can skip row groups; INT96 has no usable statistics.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Checkpointed intermediate results are removed once no DataFrame refers to them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "faregrid", conf: dict | None = None,
                  metastore: str | None = None) -> SparkSession:
    """Return a session with :data:`RECOMMENDED_CONF` plus ``conf`` applied.

    Tables outlive the process if ``metastore`` gives the address of a Hive
    metastore, or if Spark is configured with a persistent catalog.
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**RECOMMENDED_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    if metastore:
        builder = builder.config("spark.hadoop.hive.metastore.uris", metastore).enableHiveSupport()
    return builder.getOrCreate()


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``; on a single machine, else the warehouse folder.

    Jobs that must write intermediate or scratch tables put them here, because
    on a cluster these are the folders every executor is promised to reach.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root and spark.sparkContext.master.startswith("local"):
        root = spark.conf.get("spark.sql.warehouse.dir", None)
    if not root:
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    return root.rstrip("/")


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and keep it as a reliable checkpoint in the shared folder.

    Used where a plan reads the same costly intermediate result twice: the
    result is computed once, survives lost executors, and cuts the lineage.
    The context's checkpoint folder is used; only if none is set is it pointed
    at :func:`shared_root`.
    """
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(f"{shared_root(df.sparkSession)}/faregrid-checkpoints")
    return df.checkpoint(eager=True)


def fresh_path(spark: SparkSession, prefix: str) -> str:
    """A new, unused path under :func:`shared_root`."""
    return f"{shared_root(spark)}/faregrid/{prefix}-{uuid.uuid4().hex[:12]}"
