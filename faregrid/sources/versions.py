"""Which folders each table of a database reads, kept in small files beside the tables.

A session catalog may end with its process, so it can't be the only place that knows where a table's rows are. Each table has
numbered files ``<database folder>/_tables/<table>/<number>.json``. Every file is complete on its own: it has the
table's columns and the folder of each partition, or of the whole table. The one with the highest number holds. A new version is written under another name
and then renamed, which fails if the number is taken by then. So of two writers one always sees what the other stored.
"""

from __future__ import annotations

import json
import threading
import uuid
from dataclasses import dataclass, field

from pyspark.sql import SparkSession

FOLDER = "_tables"
#: Key of a table's only folder, where it has no partitions.
WHOLE = ""
_renaming = threading.Lock()


class OutdatedVersionError(RuntimeError):
    """Another writer has replaced rows that a new version was made from."""


@dataclass(frozen=True)
class Version:
    """``folders`` maps ``column=value/...`` of a partition to its folder; ``columns`` is what CREATE TABLE says of the table."""

    number: int = 0
    columns: str = ""
    folders: dict[str, str] = field(default_factory=dict)


class Files:
    """Files and folders on any store that Spark reaches."""

    def __init__(self, spark: SparkSession):
        self._hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._no_options = spark.sparkContext._gateway.new_array(getattr(self._hadoop, "Options$Rename"), 0)

    def path(self, path: str):
        return self._hadoop.Path(path)

    def system(self, path: str):
        return self.path(path).getFileSystem(self._conf)

    def names(self, folder: str) -> list[str]:
        """Names in ``folder``; none if it doesn't exist."""
        system = self.system(folder)
        return [f.getPath().getName() for f in system.listStatus(self.path(folder))] if system.exists(self.path(folder)) else []

    def read(self, path: str) -> str:
        stream = self.system(path).open(self.path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_new(self, path: str, text: str) -> bool:
        """Write a file in one step that readers see whole or not at all; false if there is one of that name."""
        written = f"{path.rsplit('/', 1)[0]}/.{uuid.uuid4().hex}"
        stream = self.system(path).create(self.path(written))
        stream.write(text.encode())
        stream.close()
        if self.move(written, path):
            return True
        self.remove(written)
        return False

    def move(self, source: str, target: str) -> bool:
        """Rename a file; false if there is one of the new name."""
        with _renaming:
            context = self._hadoop.FileContext.getFileContext(self.path(source).toUri(), self._conf)
            try:
                context.rename(self.path(source), self.path(target), self._no_options)
                return True
            except Exception as error:
                if "FileAlreadyExistsException" in str(getattr(error, "java_exception", "")):
                    return False
                raise

    def data_files(self, folder: str) -> dict[str, int]:
        """Paths and sizes of the data files at any depth below ``folder``; names with ``_`` or ``.`` in front are no data."""
        found, system = {}, self.system(folder)
        if not system.exists(self.path(folder)):
            return found
        files = system.listFiles(self.path(folder), True)
        while files.hasNext():
            file = files.next()
            if file.getPath().getName()[0] not in "_.":
                found[file.getPath().toString()] = file.getLen()
        return found

    def full(self, path: str) -> str:
        """``path`` as the store spells it, for comparison."""
        return self.system(path).makeQualified(self.path(path)).toString().rstrip("/")

    def remove(self, path: str) -> None:
        """Delete a file or folder that the caller made itself in this run."""
        self.system(path).delete(self.path(path), True)


def newest(spark: SparkSession, root: str, table: str) -> Version | None:
    """The version of ``table`` that holds in the database folder ``root``; ``None`` if none is stored."""
    files, folder = Files(spark), f"{root}/{FOLDER}/{table}"
    numbers = [int(name[:-5]) for name in files.names(folder) if name.endswith(".json") and name[:-5].isdigit()]
    if not numbers:
        return None
    stored = json.loads(files.read(f"{folder}/{max(numbers)}.json"))
    elsewhere = lambda path: path.startswith("/") or ":" in path.split("/")[0]
    return Version(max(numbers), stored["columns"], {
        part: path if elsewhere(path) else f"{root}/{path}" for part, path in stored["folders"].items()})


def commit(spark: SparkSession, root: str, table: str, folders: dict[str, str | None], seen: Version | None = None,
           columns: str | None = None) -> Version:
    """Store a version in which the partitions in ``folders`` have these folders, or are gone where there is none.

    All other partitions keep the folders of the newest version. With ``seen``, the version that the new rows were made from,
    :class:`OutdatedVersionError` tells that one of these partitions has got another folder since, and nothing is stored.
    """
    files = Files(spark)
    while True:
        last = newest(spark, root, table) or Version()
        if seen is not None and any(last.folders.get(part) != seen.folders.get(part) for part in folders):
            raise OutdatedVersionError(f"{table} has changed since version {seen.number}")
        merged = {part: path for part, path in (last.folders | folders).items() if path is not None}
        relative = {part: path.removeprefix(f"{root}/") for part, path in sorted(merged.items())}
        stored = {"columns": columns or last.columns, "folders": relative}
        if files.write_new(f"{root}/{FOLDER}/{table}/{last.number + 1}.json", json.dumps(stored, indent=0)):
            return Version(last.number + 1, stored["columns"], merged)


def tables(spark: SparkSession, root: str) -> list[str]:
    """Names of the tables stored in the database folder ``root``."""
    return sorted(Files(spark).names(f"{root}/{FOLDER}"))
