"""The histories of the weekly snapshot files, kept in step with the files as they are delivered.

Every delivered file that is new or replaces an earlier version is read, and no other. Its rows take the place of
the earlier version's. The ledger of each history (``sources.ledger``) keeps all versions.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from casaflow.plans.history import APARTMENT_RAW, HOUSE_RAW
from casaflow.sources import snapshots as S
from casaflow.sources.ledger import FileLedger, SourceFile

HISTORIES = {APARTMENT_RAW: (S.apartment_history, S.APARTMENT_COLUMNS), HOUSE_RAW: (S.house_history, S.HOUSE_COLUMNS)}
VERSIONS = "table_name string, source_file string, version int, delivered_on date, n_rows bigint, is_current boolean"


def open_history(spark: SparkSession, root: str, table: str) -> FileLedger:
    """The stored history of one table below ``root``, new or as the last delivery left it."""
    return FileLedger(spark, f"{root}/{table}")


def take_delivery(ledger: FileLedger, table: str, files: list[SourceFile], day: dt.date, read: Callable[..., DataFrame]) -> int:
    """Bring a history up to the ``files`` delivered on ``day``; returns how many of them had to be read.

    ``read`` turns the paths of files into raw snapshot rows, whose ``source_file`` is the file's name. Files
    of another kind of property are listed, but add no rows. The same delivery again changes nothing.
    """
    due = ledger.due(files)
    if due:
        raw = read(*[f.path for f in due])
        counts = {r[0]: r[1] for r in raw.groupBy("source_file").agg(F.count(F.lit(1))).collect()}
        ledger.add(due, HISTORIES[table][0](raw), "source_file", "snapshot_date", day, {f.name: counts.get(f.name, 0) for f in due})
    return len(due)


def synced_history(ledger: FileLedger, table: str) -> DataFrame:
    """The typed history of the current version of every file."""
    schema = StructType.fromDDL(", ".join(f"{name} {dtype}" for name, dtype in HISTORIES[table][1]))
    return ledger.rows(schema, "source_file")


def delivered_versions(spark: SparkSession, ledgers: dict[str, FileLedger]) -> DataFrame:
    """One row per delivered version of every file, with its number of rows and whether it is the current one."""
    rows = [(table, name, version, day, n, current) for table, ledger in ledgers.items()
            for name, version, _, day, n, _, current in ledger.entries]
    return spark.createDataFrame(rows, VERSIONS)
