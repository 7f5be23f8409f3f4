"""Ranking: global row positions without a single-task window, and top-n with ties."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casaflow.operators.joins import broadcast_if_small, join_null_safe
from casaflow.session import work_dir


def number_rows(df: DataFrame, order: list[Column], group: list[str] | None = None,
                name: str = "position", partitions: int | None = None) -> DataFrame:
    """Adds consecutive positions 1, 2, ... in ``order``, restarting per ``group``.

    A window without a partition key (or over a few huge groups) runs in one
    task. Instead the rows are range-partitioned and sorted on
    ``group + order``, each row takes ``monotonically_increasing_id`` (whose
    low bits count rows within a task), and the sorted result is checkpointed
    so the ids are fixed. A small table of per-(task, group) counts, at most
    tasks + groups rows, gives each task's starting offset and is joined back.
    Positions are bigint. ``order`` must be a total order for them to be
    deterministic.
    """
    group = group or []
    keys = [F.col(g) for g in group] + list(order)
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    work_dir(df.sparkSession)
    ranged = df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)
    tagged = ranged.withColumn("_mid", F.monotonically_increasing_id()).checkpoint()
    tagged = tagged.withColumn("_task", F.shiftright(F.col("_mid"), 33))
    counts = tagged.groupBy("_task", *group).agg(F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first"))
    w = Window.partitionBy(*group).orderBy("_task").rowsBetween(Window.unboundedPreceding, -1) if group else \
        Window.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0))).drop("_n")
    joined = join_null_safe(tagged, broadcast_if_small(offsets), ["_task", *group])
    pos = (F.col("_mid") - F.col("_first") + F.col("_offset") + 1)
    return joined.withColumn(name, pos).drop("_mid", "_task", "_first", "_offset")


def top_n_with_ties(df: DataFrame, order: Column, n: int, partition: list[str] | None = None,
                    name: str = "rank") -> DataFrame:
    """Rows whose rank (1 + rows strictly before them in ``order``) is at most ``n``.

    The rank filter is planned as a per-task top-n (WindowGroupLimit) before
    the shuffle, so only candidate rows cross the network.
    """
    w = Window.partitionBy(*(partition or [])).orderBy(order) if partition else Window.orderBy(order)
    return df.withColumn(name, F.rank().over(w)).where(F.col(name) <= n)
