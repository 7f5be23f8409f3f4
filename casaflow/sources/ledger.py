"""Tables kept in step with their source files: each file is read once, and again only when it is replaced.

A folder holds the parsed rows, one batch for each addition, and a ledger that lists every version of every file
with the batch it went into. An addition counts once its new ledger has its name, so one that stops halfway leaves
no trace in the table and is simply repeated. Rows of replaced and removed files stay in their batches but are
no longer read.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

ENTRY_SCHEMA = "name string, version int, stamp string, added_on date, n_rows bigint, batch string, is_current boolean"


@dataclass(frozen=True)
class SourceFile:
    """A file or folder of rows; ``stamp`` differs between its versions."""

    name: str
    path: str
    stamp: str


def file_system(spark: SparkSession, path: str):
    """Hadoop's path class, the path and its file system."""
    paths = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    p = paths(path)
    return paths, p, p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def list_files(spark: SparkSession, path: str) -> list[SourceFile]:
    """All data files at ``path``, stamped by size and time of change."""
    _, p, fs = file_system(spark, path)
    found, listing = [], fs.listFiles(p, True)
    while listing.hasNext():
        status = listing.next()
        if not status.getPath().getName().startswith(("_", ".")):
            uri = status.getPath().toUri().toString()
            found.append(SourceFile(uri, status.getPath().toString(), f"{status.getLen()}-{status.getModificationTime()}"))
    return found


def file_of_row():
    """The name under which ``list_files`` lists the file that a row was read from."""
    return F.regexp_replace(F.col("_metadata.file_path"), "^file:/+", "file:/")


class FileLedger:
    """The parsed rows of a changing set of files, below the folder ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self._spark, self._root = spark, root
        self.entries: list = []
        self._number = 0
        _, p, fs = file_system(spark, f"{root}/ledger")
        names = sorted(s.getPath().getName() for s in fs.listStatus(p)) if fs.exists(p) else []
        names = [n for n in names if n.startswith("v=")]
        if names:
            self._number = int(names[-1].split("=")[1].split("-")[0])
            self.entries = [tuple(r) for r in spark.read.schema(ENTRY_SCHEMA).json(f"{root}/ledger/{names[-1]}").collect()]

    def due(self, files: list[SourceFile]) -> list[SourceFile]:
        """Those files that are new or replaced. A version that was replaced before doesn't come back."""
        known = {(e[0], e[2]) for e in self.entries}
        return [f for f in files if (f.name, f.stamp) not in known]

    def missing(self, files: list[SourceFile]) -> list[str]:
        """Names of current files that are not among ``files``."""
        present = {f.name for f in files}
        return [e[0] for e in self.entries if e[6] and e[0] not in present]

    def add(self, files: list[SourceFile], rows: DataFrame, file_column: str, partition_by: str,
            added_on: dt.date | None = None, n_rows: dict[str, int] | None = None, removed: list[str] | None = None) -> None:
        """Store the parsed ``rows`` of ``files``, whose names stand in ``file_column``, in place of earlier versions."""
        batch = f"b{uuid.uuid4().hex[:16]}"
        if files:
            (rows.withColumnRenamed(file_column, "_file").write.option("partitionOverwriteMode", "static")
             .partitionBy(partition_by).parquet(f"{self._root}/data/batch={batch}"))
        latest = {}
        for e in self.entries:
            latest[e[0]] = max(e[1], latest.get(e[0], 0))
        out = {f.name for f in files} | set(removed or [])
        entries = [(*e[:6], e[6] and e[0] not in out) for e in self.entries]
        entries += [(f.name, latest.get(f.name, 0) + 1, f.stamp, added_on, (n_rows or {}).get(f.name), batch, True) for f in files]
        self._number, self.entries = self._number + 1, entries
        self._write_ledger()

    def _write_ledger(self) -> None:
        """Write the next ledger, one JSON line for each entry, and give it its name when it is complete.

        Of two writers at once, both complete a ledger of their own; readers take one of them, whole.
        """
        names = [part.split()[0] for part in ENTRY_SCHEMA.split(", ")]
        lines = "".join(json.dumps(dict(zip(names, e)), default=str) + "\n" for e in self.entries)
        name = f"{self._number:08d}-{uuid.uuid4().hex[:12]}"
        paths, draft, fs = file_system(self._spark, f"{self._root}/ledger/draft-{name}")
        out = fs.create(draft)
        out.write(bytearray(lines.encode()))
        out.close()
        if not fs.rename(draft, paths(f"{self._root}/ledger/v={name}")):
            raise OSError(f"Could not name the new ledger in {self._root}")

    def rows(self, schema: StructType, file_column: str) -> DataFrame:
        """The rows of all current files, in the columns of ``schema``, which include ``file_column``."""
        batches = sorted({e[5] for e in self.entries if e[6]})
        if not batches:
            return self._spark.createDataFrame([], schema)
        kept = StructType([f for f in schema if f.name != file_column]).add("_file", "string").add("batch", "string")
        found = (self._spark.read.schema(kept).option("basePath", f"{self._root}/data")
                 .parquet(*[f"{self._root}/data/batch={b}" for b in batches]))
        old = [(e[0], e[5]) for e in self.entries if not e[6] and e[5] in set(batches)]
        if old:  # one row for each replaced file, so it is as small as the ledger
            found = found.join(F.broadcast(self._spark.createDataFrame(old, "_file string, batch string")), ["_file", "batch"], "left_anti")
        return found.withColumnRenamed("_file", file_column).select(*schema.fieldNames())
