"""The trip database: a namespace holding the fact table and the summary tables.

Tables are Parquet tables in the session catalog. Without a transactional
table format, new rows are first written in full to a fresh folder next to the
old one; only then does a new version of the table name it (see
:mod:`faregrid.sources.versions`), and the session's table is pointed at it. A
failed write therefore leaves the table on its previous version, fully readable.
Versions lie beside the tables, so :func:`open_database` finds a database again
from its folder alone, whatever catalog its last session had.

Summaries keyed by pick-up day or hour grow with the calendar, so they are
stored partitioned by the month of that key (a ``trip_month`` column, yyyymm,
hidden when the table is read through :func:`read_summary`). Their refreshes
read and rewrite only the months they touch, and switch each month's
partition location on its own. The other summaries are small and bounded
(vendors by month, zone pairs) and are switched as a whole.

Replaced folders are kept, since a reader of the previous version may still
need them, until :func:`clean_up` is called.
"""

from __future__ import annotations

import datetime as dt
import threading
import uuid
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from faregrid.functions import utc_date
from faregrid.schemas import DROPOFF, FACT_PARTITIONS, FACT_TABLE, FACT_TRIPS, PICKUP, SPECS_BY_NAME, SUMMARY_SPECS, SummarySpec, conform, ddl
from faregrid.sources import versions
from faregrid.sources.versions import WHOLE, Files, Version

#: Hidden partition column of summaries keyed by pick-up day or hour: the key's UTC year * 100 + month.
MONTH = "trip_month"
#: Stored size of the trips that compaction sorts in one task; in memory they take some ten times as much.
SORTED_BYTES = 16 << 20
NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"

#: Folders of tables that this process has written, the only ones it may remove.
_made: set[str] = set()
#: Partitions as this process has pointed them, by application and table.
_pointed: dict[tuple[str, str], dict[str, str]] = {}
#: One lock for each table, held while the session's table is pointed at its newest version.
_pointing: dict[str, threading.Lock] = {}


def qualified(db: str, table: str) -> str:
    return f"`{db}`.`{table}`"


def create_namespace(spark: SparkSession, db: str, location: str | None = None) -> None:
    """Create database ``db`` if absent, optionally rooted at ``location``."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{db}`{where}")


def database_location(spark: SparkSession, db: str) -> str:
    return spark.catalog.getDatabase(db).locationUri.rstrip("/")


def table_location(spark: SparkSession, name: str) -> str:
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()
    return next(r.data_type for r in rows if r.col_name == "Location").rstrip("/")


def table_exists(spark: SparkSession, db: str, table: str) -> bool:
    return spark.catalog.tableExists(f"{db}.{table}")


def open_database(spark: SparkSession, db: str, location: str) -> list[str]:
    """Register the database stored in the folder ``location`` as ``db``, with its tables as they are now.

    Nothing but the folder is needed, so runs with catalogs of their own can share a database. A new folder gives an empty
    database. Returns the names of the tables found. A ``db`` that already lies in another folder raises ``ValueError``.
    """
    create_namespace(spark, db, location)
    if Files(spark).full(database_location(spark, db)) != Files(spark).full(location):
        raise ValueError(f"database {db} lies in {database_location(spark, db)}, not in {location}")
    root = database_location(spark, db)
    found = [table for table in versions.tables(spark, root) if versions.newest(spark, root, table).columns]
    for table in found:
        point(spark, db, table)
    return found


def _version(spark: SparkSession, db: str, table: str) -> Version | None:
    """The newest version of ``table``. One that so far only the session's catalog knows is stored first."""
    root, name = database_location(spark, db), qualified(db, table)
    found = versions.newest(spark, root, table)
    if found is None and table_exists(spark, db, table):
        described = {r.col_name: r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name}").collect()}
        partitioned = "# Partition Information" in described
        spec = SPECS_BY_NAME.get(table)
        columns = _fact_columns() if table == FACT_TABLE else _stored_columns(spec) if spec else None
        folders = {WHOLE: described["Location"]}
        if partitioned and not _is_stream_fed(spark, described["Location"]):
            folders = {part: next(r.data_type for r in spark.sql(f"DESCRIBE TABLE EXTENDED {name} PARTITION {_partition(part)}").collect()
                                  if r.col_name == "Location") for part in _partitions(spark, name)}
        found = versions.commit(spark, root, table, folders, columns=columns)
    return found


def _partitions(spark: SparkSession, name: str) -> set[str]:
    return {r[0] for r in spark.sql(f"SHOW PARTITIONS {name}").collect()}


def _partition(part: str) -> str:
    """``a=1/b=2`` as SQL names the partition."""
    pairs = [pair.split("=", 1) for pair in part.split("/")]
    return "(" + ", ".join(f"`{column}` = {'NULL' if value == NULL_FOLDER else value}" for column, value in pairs) + ")"


def point(spark: SparkSession, db: str, table: str) -> str:
    """Create the session's ``table`` if absent, and let it read the folders of its newest version; returns its full name."""
    name, root = qualified(db, table), database_location(spark, db)
    with _pointing.setdefault(name, threading.Lock()):
        version = versions.newest(spark, root, table)
        whole = version.folders.get(WHOLE)
        if not table_exists(spark, db, table):
            spark.sql(f"CREATE TABLE {name} {version.columns} LOCATION '{whole or f'{root}/{table}'}'")
        elif whole and table_location(spark, name) != Files(spark).full(whole):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{whole}'")
        if not whole:
            _point_partitions(spark, name, version.folders)
        spark.sql(f"REFRESH TABLE {name}")
    return name


def _point_partitions(spark: SparkSession, name: str, folders: dict[str, str]) -> None:
    """Give the session's table the partitions in ``folders``; one that was pointed at its folder before costs nothing."""
    session = (spark.sparkContext.applicationId, name)
    existing, pointed, added = _partitions(spark, name), _pointed.get(session, {}), []
    for part, folder in folders.items():
        if part not in existing:
            added.append(f"PARTITION {_partition(part)} LOCATION '{folder}'")
        elif pointed.get(part) != folder:
            spark.sql(f"ALTER TABLE {name} PARTITION {_partition(part)} SET LOCATION '{folder}'")
    if added:
        spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {' '.join(added)}")
    for part in existing - folders.keys():
        spark.sql(f"ALTER TABLE {name} DROP IF EXISTS PARTITION {_partition(part)}")
    _pointed[session] = folders


def _switch(spark: SparkSession, db: str, table: str, folders: dict[str, str | None], seen: Version | None = None,
            columns: str | None = None) -> str:
    """Store a version of ``table`` with these folders, and point the session's table at it."""
    versions.commit(spark, database_location(spark, db), table, folders, seen, columns)
    return point(spark, db, table)


def _fact_columns() -> str:
    return f"({ddl(FACT_TRIPS)}) USING parquet PARTITIONED BY ({', '.join(FACT_PARTITIONS)})"


def create_fact(spark: SparkSession, db: str, reset: bool = False) -> str:
    """Create the empty fact table partitioned by ``(puYear, puMonth)``; idempotent.

    Existing trips are kept unless ``reset=True``, which empties the table.
    """
    version = _version(spark, db, FACT_TABLE)
    if version is None or reset:
        return _switch(spark, db, FACT_TABLE, dict.fromkeys(version.folders if version else ()), columns=_fact_columns())
    return qualified(db, FACT_TABLE) if table_exists(spark, db, FACT_TABLE) else point(spark, db, FACT_TABLE)


def register_fact(spark: SparkSession, db: str, path: str) -> str:
    """Register the fact folder at ``path`` (for instance one fed by a stream) as ``db``'s fact table.

    Reads through the table see the same rows as reads of the folder: for a
    stream-fed folder, only files its sink has committed; for any other, the
    partitions found there now.
    """
    if _is_stream_fed(spark, path):
        return _switch(spark, db, FACT_TABLE, {WHOLE: path}, columns=_fact_columns())
    files, folders = Files(spark), {}
    for year in [n for n in files.names(path) if n.startswith("puYear=")]:
        folders |= {f"{year}/{month}": f"{path}/{year}/{month}" for month in files.names(f"{path}/{year}") if month.startswith("puMonth=")}
    return _switch(spark, db, FACT_TABLE, folders, columns=_fact_columns())


def _is_stream_fed(spark: SparkSession, path: str) -> bool:
    """Whether a stream's file sink keeps its log in the folder; reads then see only what that log names."""
    return "_spark_metadata" in Files(spark).names(path)


def read_fact(spark: SparkSession, db: str) -> DataFrame:
    """The fact table in declared column order."""
    return conform(spark.table(qualified(db, FACT_TABLE)), FACT_TRIPS)


def new_folder(parent: str, name: str) -> str:
    """An unused folder that this process may remove again."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    path = f"{parent}/{name}-{stamp}-{uuid.uuid4().hex[:8]}"
    _made.add(path)
    return path


def month_of(spec: SummarySpec) -> Column:
    """``trip_month`` of a row of ``spec``: the UTC year * 100 + month of its day or hour key."""
    day = F.col(spec.time_key) if spec.time_key == "trip_date" else utc_date(spec.time_key)
    return (F.year(day) * 100 + F.month(day)).cast("int")


def _stored_rows(rows: DataFrame, spec: SummarySpec) -> DataFrame:
    rows = conform(rows, spec.schema)
    return rows.withColumn(MONTH, month_of(spec)) if spec.time_key else rows


def _stored_columns(spec: SummarySpec) -> str:
    columns = ddl(spec.schema)
    if spec.time_key:
        return f"({columns}, `{MONTH}` int) USING parquet PARTITIONED BY (`{MONTH}`)"
    return f"({columns}) USING parquet"


def _write_snapshot(rows: DataFrame, spec: SummarySpec, path: str) -> None:
    """Write a snapshot with files of the size adaptive execution aims for.

    The ``rebalance`` hint lets adaptive execution merge small output
    partitions and split large ones, so each month gets a few well-sized files
    instead of one small file per task and month.
    """
    if spec.time_key:
        _stored_rows(rows, spec).hint("rebalance", MONTH).write.partitionBy(MONTH).parquet(path)
    else:
        _stored_rows(rows, spec).hint("rebalance").write.parquet(path)


def _month_folders(spark: SparkSession, path: str) -> dict[str, str]:
    """The partitions written to a snapshot folder."""
    return {name: f"{path}/{name}" for name in Files(spark).names(path) if name.startswith(f"{MONTH}=")}


def create_summary(spark: SparkSession, db: str, spec: SummarySpec, table: str | None = None,
                   initial: DataFrame | None = None) -> str:
    """Create summary table ``table`` (default ``spec.name``) if absent, optionally filled from ``initial``."""
    table = table or spec.name
    if _version(spark, db, table) is not None:
        return qualified(db, table) if table_exists(spark, db, table) else point(spark, db, table)
    path = new_folder(f"{database_location(spark, db)}/{table}", "snapshot")
    _write_snapshot(initial if initial is not None else spark.createDataFrame([], spec.schema), spec, path)
    folders = _month_folders(spark, path) if spec.time_key else {WHOLE: path}
    try:
        return _switch(spark, db, table, folders, seen=Version(), columns=_stored_columns(spec))
    except versions.OutdatedVersionError:  # created by another writer meanwhile
        return point(spark, db, table)


def create_summaries(spark: SparkSession, db: str) -> list[str]:
    """Create the nine empty summary tables; existing ones are left as they are."""
    return [create_summary(spark, db, spec) for spec in SUMMARY_SPECS]


def replace_summary(spark: SparkSession, db: str, table: str, rows: DataFrame, spec: SummarySpec,
                    seen: Version | None = None) -> str:
    """Make ``rows`` the new content of a summary ``table`` that has no time key; returns the new snapshot.

    ``rows`` may read the table itself: they are first written in full to a
    fresh snapshot folder, and only then does the table switch to it. ``seen``
    is the version that ``rows`` were made from; if another writer has replaced
    it meanwhile, :class:`~faregrid.sources.versions.OutdatedVersionError` is raised and the table stays.
    """
    if spec.time_key:
        raise ValueError(f"{spec.name} is stored by month; use replace_months")
    path = new_folder(f"{database_location(spark, db)}/{table}", "snapshot")
    _write_snapshot(rows, spec, path)
    _switch(spark, db, table, {WHOLE: path}, seen)
    return path


def month_part(month: int | None) -> str:
    """A month's partition of a summary stored by month."""
    return f"{MONTH}={NULL_FOLDER if month is None else month}"


def current_version(spark: SparkSession, db: str, table: str) -> Version:
    """The version of a stored table that holds now."""
    return _version(spark, db, table) or Version()


def read_version(spark: SparkSession, version: Version, spec: SummarySpec, months: list[int | None] | None = None) -> DataFrame:
    """The rows of a summary as ``version`` has them, whatever is stored since; ``months`` selects some of its partitions."""
    parts = version.folders if months is None else [month_part(m) for m in months]
    folders = [version.folders[part] for part in parts if part in version.folders]
    return conform(spark.read.schema(spec.schema).parquet(*folders), spec.schema) if folders else spark.createDataFrame([], spec.schema)


def replace_months(spark: SparkSession, db: str, table: str, rows: DataFrame, spec: SummarySpec,
                   months: list | None = None, seen: Version | None = None) -> tuple[str, list]:
    """Make ``rows`` the new content of ``months`` in a month-partitioned summary; by default, of every month they hold.

    The rows are written to a fresh snapshot folder first; then one new version
    switches all these months to their new folders, and drops those that have no rows left.
    Other months are not touched. ``seen`` is as in :func:`replace_summary`, for
    these months alone. Returns the snapshot folder and the months written.
    """
    path = new_folder(f"{database_location(spark, db)}/{table}", "snapshot")
    _write_snapshot(rows, spec, path)
    written = _month_folders(spark, path)
    _switch(spark, db, table, dict.fromkeys(map(month_part, months or [])) | written, seen)
    return path, [None if part.endswith(NULL_FOLDER) else int(part.split("=")[1]) for part in written]


def remove_snapshot(spark: SparkSession, path: str) -> None:
    """Delete a snapshot folder that the caller itself wrote earlier in the same run and no longer serves."""
    Files(spark).remove(path)


def clean_up(spark: SparkSession, db: str) -> list[tuple[str, int, int]]:
    """Delete stored data that no table of ``db`` reads any more: replaced years, earlier versions, failed writes.

    Only folders that this process wrote are removed. What other runs have left is counted, for the operator to judge, and
    files outside the database's folder are never looked at. Call it when no other job uses the database, since readers of an
    earlier version would lose their files. Returns ``(table, removed files, unread files left)`` for each table.
    """
    root, files, found = database_location(spark, db), Files(spark), []
    made = {files.full(path) for path in _made}
    for table in versions.tables(spark, root):
        read = {files.full(folder) for folder in versions.newest(spark, root, table).folders.values()}
        unread: dict[str, int] = {}
        for path in files.data_files(f"{root}/{table}"):
            folder = path.rsplit("/", 1)[0]
            if folder not in read:
                unread[folder] = unread.get(folder, 0) + 1
        own = [folder for folder in unread if any(f"{folder}/".startswith(f"{path}/") for path in made)]
        for folder in own:
            files.remove(folder)
        found.append((table, sum(unread[f] for f in own), sum(n for f, n in unread.items() if f not in own)))
    return found


def read_summary(spark: SparkSession, db: str, table: str, spec: SummarySpec) -> DataFrame:
    return conform(spark.table(qualified(db, table)), spec.schema)


def summary_sizes(spark: SparkSession, db: str) -> DataFrame:
    """One row per summary table of ``db``: ``summary_table`` and its ``row_count``."""
    counts = [spark.table(qualified(db, spec.name)).agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(spec.name).alias("summary_table"), "row_count") for spec in SUMMARY_SPECS]
    result = counts[0]
    for part in counts[1:]:
        result = result.unionByName(part)
    return result


def writable_fact(spark: SparkSession, db: str) -> str:
    """The fact table's full name, if loads may write to it."""
    name = create_fact(spark, db)
    if WHOLE in current_version(spark, db, FACT_TABLE).folders:
        raise ValueError(f"{name} is fed by a stream; rows written by a load would not be seen")
    return name


def write_trips(spark: SparkSession, trips: DataFrame, db: str, mode: str = "append",
                years: list[int] | None = None) -> None:
    """Write fact rows into the partitioned fact table.

    ``mode="append"`` adds the rows: loading a year twice doubles it, since
    trips carry no id. ``mode="replace"`` makes each year in ``years`` hold
    exactly its rows in ``trips``: the year is written in full to a fresh
    folder first, and only then are its month partitions pointed at the new
    folders (months no longer present are dropped). A stopped or failed run
    therefore leaves the year as it was, and a rerun leaves one copy of each
    row; other years are not touched. Rows are matched to table columns by
    name. Each task sorts its rows by folder and pick-up time, without a
    shuffle, so row-group statistics let window filters skip data.

    A folder fed by a stream can only be written by that stream: anything
    else would stay invisible, so it is refused before any write.
    """
    name = writable_fact(spark, db)
    rows = conform(trips, FACT_TRIPS).sortWithinPartitions(*FACT_PARTITIONS, "tpepPickupDateTime")
    if mode == "append":
        _add_new_months(spark, db, trips)
        rows.select(*spark.table(name).columns).write.insertInto(name)
        return
    if mode != "replace":
        raise ValueError(f"mode must be 'append' or 'replace', not {mode!r}")
    for year in years or []:
        _replace_year(spark, db, rows.where(F.col("puYear") == int(year)), int(year))


def _load_folder(spark: SparkSession, db: str, year: int) -> str:
    return new_folder(f"{database_location(spark, db)}/{FACT_TABLE}/_loads", f"puYear={year}")


def new_load_folder(spark: SparkSession, db: str) -> str:
    """An unused folder for the rows of a load that holds several years."""
    return new_folder(f"{database_location(spark, db)}/{FACT_TABLE}/_loads", "load")


def _add_new_months(spark: SparkSession, db: str, trips: DataFrame) -> None:
    """Give each month of ``trips`` that the table lacks a fresh folder.

    Its default folder may still hold rows from before the month was dropped.
    """
    months = sorted((r[0], r[1]) for r in trips.select(*FACT_PARTITIONS).distinct().collect() if None not in r)
    add_months(spark, db, {f"puYear={y}/puMonth={m}": f"{_load_folder(spark, db, y)}/puMonth={m}" for y, m in months})


def add_months(spark: SparkSession, db: str, folders: dict[str, str]) -> None:
    """Let the fact table read these folders for the months it lacks; months it has keep theirs."""
    while True:
        seen = current_version(spark, db, FACT_TABLE)
        new = {part: folder for part, folder in folders.items() if part not in seen.folders}
        try:
            if new:
                _switch(spark, db, FACT_TABLE, new, seen)
            return
        except versions.OutdatedVersionError:  # another load has added one of these months
            continue


def _replace_year(spark: SparkSession, db: str, rows: DataFrame, year: int) -> None:
    path = _load_folder(spark, db, year)
    rows.drop("puYear").write.partitionBy("puMonth").parquet(path)
    old = [part for part in current_version(spark, db, FACT_TABLE).folders if part.startswith(f"puYear={year}/")]
    new = {f"puYear={year}/{month}": f"{path}/{month}" for month in Files(spark).names(path) if month.startswith("puMonth=")}
    _switch(spark, db, FACT_TABLE, dict.fromkeys(old) | new)


def compact_fact(spark: SparkSession, db: str, file_bytes: int = 128 << 20, parallelism: int = 16) -> list[tuple[str, int, int]]:
    """Store months of the fact table that consist of many small files anew, in files of about ``file_bytes``.

    A month is rewritten only if that leaves it fewer files. Its rows are first written in full to a fresh folder and then
    switched, so the table stays readable; :func:`clean_up` removes the replaced files. Call it while no load appends, as a
    row appended meanwhile to a rewritten month would be left behind. Returns ``(partition, files before, files after)``.

    Rows are sorted by pick-up time in pieces of about ``SORTED_BYTES``, which are then strung together, up to ``parallelism``
    months at once. So a task needs the memory of a piece, however large the files get.
    """
    files, name = Files(spark), writable_fact(spark, db)
    seen = current_version(spark, db, FACT_TABLE)
    sizes = {part: list(files.data_files(folder).values()) for part, folder in seen.folders.items()}
    wanted = {part: max(1, -(-sum(own) // file_bytes)) for part, own in sizes.items()}
    crowded = {part: n for part, n in wanted.items() if len(sizes[part]) > n}
    if crowded:
        path, pieces = new_load_folder(spark, db), new_load_folder(spark, db)
        rows = spark.table(name).where(F.concat(F.lit("puYear="), "puYear", F.lit("/puMonth="), "puMonth").isin(list(crowded)))
        # The hash parts trips of one pick-up time, such as those without any.
        ranges = rows.repartitionByRange(max(1, sum(sum(sizes[part]) for part in crowded) // SORTED_BYTES), *FACT_PARTITIONS, PICKUP,
                                         F.xxhash64(DROPOFF, "puLocationId", "doLocationId", "totalAmount"))
        ranges.sortWithinPartitions(*FACT_PARTITIONS, PICKUP).write.partitionBy(*FACT_PARTITIONS).parquet(pieces)
        columns = StructType([f for f in FACT_TRIPS if f.name not in FACT_PARTITIONS])

        def string_together(part: str) -> None:
            spark.read.schema(columns).parquet(f"{pieces}/{part}").coalesce(crowded[part]).write.parquet(f"{path}/{part}")

        with ThreadPoolExecutor(max_workers=parallelism) as pool:
            list(pool.map(string_together, crowded))
        files.remove(pieces)
        _switch(spark, db, FACT_TABLE, {part: f"{path}/{part}" for part in crowded}, seen)
    after = current_version(spark, db, FACT_TABLE).folders
    return [(part, len(own), len(files.data_files(after[part]))) for part, own in sizes.items()]
