"""Reading the stored tables by name, and writing dated partitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """The Parquet table ``name`` stored under ``base_dir``."""
    return spark.read.parquet(f"{base_dir.rstrip('/')}/{name}.parquet")


def write_partitions(df: DataFrame, path: str, partition_col: str = "snapshot_date", fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_col``, replacing only the partitions it holds.

    Dynamic partition overwrite makes a rerun of one date replace that date's
    partition and leave the others alone. Each task sorts its own rows by the
    partition column so it keeps one file open at a time; no shuffle is added,
    so a large date is still written by many tasks in parallel.
    """
    (
        df.sortWithinPartitions(partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .format(fmt)
        .save(path)
    )


def write_tables(tables: dict[str, DataFrame], folder: str) -> dict[str, DataFrame]:
    """Write each table to a new folder of its name below ``folder`` and return them as stored.

    Tables with a snapshot_date are partitioned by it. A folder that exists already is an error, so no
    earlier result is ever replaced.
    """
    stored = {}
    for name, table in tables.items():
        dates = ["snapshot_date"] if {"snapshot_date"} < set(table.columns) else []
        rows = table.sortWithinPartitions(*dates) if dates else table
        rows.write.option("partitionOverwriteMode", "static").partitionBy(*dates).parquet(f"{folder}/{name}")
        stored[name] = table.sparkSession.read.schema(table.schema).parquet(f"{folder}/{name}").select(*table.columns)
    return stored


def spread_for_parsing(df: DataFrame) -> DataFrame:
    """``df`` spread over the cluster's cores when its scan yields fewer partitions.

    Parsing text is CPU-bound, and a single large or unsplittable file would
    otherwise be parsed by one task. Large inputs already arrive in many
    partitions and are returned unchanged, without a shuffle.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df
