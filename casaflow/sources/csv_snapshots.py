"""Weekly snapshot CSV files: reading them into raw rows, writing dated CSV snapshots.

Snapshot files carry their own headers, which changed over time (older files
say ``An construcţie`` and ``Parking Places`` and lack ``Website``). One
multi-file CSV read would bind every file to a single header by position, so
files are grouped by their header line first and each group is read with its
own header; columns are then renamed to snake_case by name and stacked with
``unionByName``. Every value stays text, exactly as in the file, so the typed
history applies the same reading rules as for stored rows.
"""

from __future__ import annotations

import re
import unicodedata
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Header names of the snapshot files that do not follow from the snake_case rule.
HEADER_ALIASES = {
    "date": "date_text",
    "height_regiment": "height_code",
    "resistence_structure": "structure",
    "built_area_ground_cver": "footprint_area",
    "fronts_no": "fronts",
}


def snake_case(name: str) -> str:
    """``Total Usable Area`` -> ``total_usable_area``; ``An construcţie`` -> ``an_constructie``."""
    ascii_name = unicodedata.normalize("NFKD", name).encode("ascii", "ignore").decode()
    key = re.sub(r"[^0-9a-zA-Z]+", "_", ascii_name).strip("_").lower()
    return HEADER_ALIASES.get(key, key)


def normalize_names(df: DataFrame) -> DataFrame:
    """All column names in snake_case (dots, spaces and diacritics folded)."""
    return df.toDF(*[snake_case(c) for c in df.columns])


def rename_positional(df: DataFrame, names: list[str]) -> DataFrame:
    """Rename every column by position, refusing a width mismatch."""
    if len(names) != len(df.columns):
        raise ValueError(f"expected {len(df.columns)} names, got {len(names)}")
    return df.toDF(*names)


def _header_groups(spark: SparkSession, folder: str, pattern: str) -> dict:
    """Files in ``folder`` whose name matches ``pattern``, grouped by their header line.

    Only the first line of each file is read, through the Hadoop file system,
    so grouping costs one small read per file however large the files are.
    """
    jvm = spark.sparkContext._jvm
    base = jvm.org.apache.hadoop.fs.Path(folder)
    fs = base.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    groups: dict[str, list[str]] = {}
    for status in fs.listStatus(base):
        path = status.getPath()
        if status.isFile() and re.search(pattern, path.getName()):
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(path), "UTF-8"))
            try:
                header = reader.readLine() or ""
            finally:
                reader.close()
            groups.setdefault(header.lstrip("\ufeff"), []).append(path.toString())
    return groups


def read_snapshot_csvs(spark: SparkSession, folder: str, pattern: str = r"^apartments_.*\.csv$") -> DataFrame:
    """Raw snapshot rows (all text) from the CSV files in ``folder`` whose name matches ``pattern``.

    Adds ``source_file`` (the file name) and ``loaded_at`` (the file's
    modification time). ``NA`` stays text here; the typed history reads it as
    missing. The list of files is small (one per week) and is the only thing
    collected.
    """
    parts = []
    for header, paths in _header_groups(spark, folder, pattern).items():
        df = (spark.read.option("header", True).option("multiLine", True).option("escape", '"')
              .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
              .option("inferSchema", False).csv(paths))
        df = normalize_names(df).select(
            "*", F.col("_metadata.file_name").alias("source_file"),
            F.col("_metadata.file_modification_time").cast("timestamp_ntz").alias("loaded_at"))
        parts.append(df)
    if not parts:
        raise FileNotFoundError(f"no snapshot files matching {pattern} in {folder}")
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts)


def write_snapshot_csv(df: DataFrame, folder: str, partition_col: str = "snapshot_date") -> None:
    """Write a snapshot as CSV with a header and ``NA`` for missing values, one folder per date.

    A rerun of a date replaces that date's folder only.
    """
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").option("header", True)
     .option("nullValue", "NA").option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .option("escape", '"').partitionBy(partition_col).csv(folder))
