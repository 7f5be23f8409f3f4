"""The store of parsed tables: raw rows and pages parsed once, kept as Parquet.

Parsing every text value (trimming, number and date reading) or page is the costly part of most jobs, and dozens
of jobs need it. The first one writes the result into the shared work folder (``spark.checkpoint.dir``),
partitioned so that later filters prune it. A ledger (``sources.ledger``) lists the raw table's files that are in
it: when a file is added or replaced, only that file is parsed. Another result schema or changed parsing code gets
a fresh copy.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame, SparkSession

from casaflow.session import work_dir
from casaflow.sources.ledger import FileLedger, file_of_row, file_system, list_files

_LEDGERS: dict[str, FileLedger] = {}
_SCHEMAS: dict[tuple, object] = {}
#: Names the raw file of each row; ``build`` must hand this column on.
FILE = "raw_file"


def _code_version() -> str:
    """Hash of the parsing code (``functions`` and ``sources``), part of every store key."""
    digest = hashlib.sha1()
    for sub in ("functions", "sources"):
        # Works for a package in a zip file, too.
        for file in sorted((resources.files("casaflow") / sub).iterdir(), key=lambda file: file.name):
            if file.name.endswith(".py"):
                digest.update(file.name.encode() + file.read_bytes())
    return digest.hexdigest()[:16]


CODE_VERSION = _code_version()


def stored(spark: SparkSession, source_path: str, name: str, build: Callable[[DataFrame], DataFrame],
           partition_by: str = "snapshot_date") -> DataFrame:
    """``build`` applied to the raw table at ``source_path``, read from the store after new files are added to it.

    ``build`` works row by row: its result for one file doesn't depend on the others.
    """
    _, p, fs = file_system(spark, source_path)
    source = fs.makeQualified(p).toString()
    files = list_files(spark, source_path)
    session = spark.sparkContext.applicationId
    known = (session, source, name, tuple(sorted(f.stamp for f in files)))
    if known not in _SCHEMAS:
        raw = spark.read.parquet(source_path)
        _SCHEMAS[known] = (raw.schema, build(raw.withColumn(FILE, file_of_row())).schema)
    raw_schema, schema = _SCHEMAS[known]
    key = hashlib.sha1("|".join([source, schema.json(), CODE_VERSION]).encode()).hexdigest()[:16]
    root = f"{work_dir(spark)}/store/{name}-{key}"
    ledger = _LEDGERS.get(root + session)
    if ledger is None or ledger.due(files) or ledger.missing(files):
        ledger = _LEDGERS[root + session] = FileLedger(spark, root)  # another session may have added them
        due, gone = ledger.due(files), ledger.missing(files)
        if due or gone:
            reader = spark.read.schema(raw_schema)
            if fs.getFileStatus(p).isDirectory():
                reader = reader.option("basePath", source_path)
            rows = build(reader.parquet(*[f.path for f in due]).withColumn(FILE, file_of_row())) if due else None
            ledger.add(due, rows, FILE, partition_by, removed=gone)
    return ledger.rows(schema, FILE).drop(FILE)
