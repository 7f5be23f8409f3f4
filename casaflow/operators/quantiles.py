"""Exact quantiles (linear interpolation) that no task gathers a group for.

Rows are counted per distinct value first, so a value that repeats very often is one row. The counts are
range-partitioned in order, and running totals within each range and over the ranges give the positions
that each value covers. The quantile of sorted values x1..xn at p is the value at 1-based position
1 + (n - 1) p, interpolated between its neighbours. One method serves every size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from casaflow.operators.joins import join_null_safe
from casaflow.session import work_dir


def quantiles_of_counts(counts: DataFrame, probs, group: list[str]) -> DataFrame:
    """``q_<i>`` columns per group, from distinct values ``value`` that stand for ``n_rows`` rows each."""
    work_dir(counts.sparkSession)
    # The checkpoint fixes which task holds which range; ranges ascend with the task's number.
    ranged = (counts.repartitionByRange(*[F.col(g) for g in group], F.col("value"))
              .withColumn("_range", F.spark_partition_id()).checkpoint())
    before = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (ranged.groupBy("_range", *group).agg(F.sum("n_rows").alias("_in_range"))
              .select("_range", *group, F.coalesce(F.sum("_in_range").over(before), F.lit(0)).alias("_before"),
                      F.sum("_in_range").over(Window.partitionBy(*group)).alias("_n")))
    within = Window.partitionBy("_range", *group).orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    placed = (join_null_safe(ranged.withColumn("_running", F.sum("n_rows").over(within)), ranges, ["_range", *group])
              .withColumn("_last", F.col("_before") + F.col("_running")))

    def quantile(p: float) -> Column:
        place = 1 + (F.col("_n") - 1) * F.lit(p)
        low, high = F.floor(place), F.ceil(place)

        def value_at(position: Column) -> Column:
            return F.max(F.when((F.col("_last") - F.col("n_rows") < position) & (position <= F.col("_last")), F.col("value")))

        share = F.max(place - low)
        return F.when(share == 0, value_at(low)).otherwise((1 - share) * value_at(low) + share * value_at(high))

    return placed.groupBy(*group).agg(*[quantile(float(p)).alias(f"q_{i}") for i, p in enumerate(probs)])


def grouped_quantiles(df: DataFrame, col: str, probs, group: list[str] | None = None) -> DataFrame:
    """One row per group with ``q_<i>`` columns, the exact quantiles of ``col`` at ``probs``.

    Nulls are ignored; a group with no values gets nulls. Groups are the distinct values of ``group``
    among all rows (an empty list means one global row).
    """
    group = list(group or [])
    values = df.select(*group, F.col(col).cast("double").alias("value"))
    counts = values.where(F.col("value").isNotNull()).groupBy(*group, "value").agg(F.count(F.lit(1)).alias("n_rows"))
    found = quantiles_of_counts(counts, probs, group)
    return join_null_safe(values.select(*group).distinct(), found, group, "left") if group else found


def column_quantiles(df: DataFrame, cols, probs) -> dict:
    """``{column: [quantiles]}`` over all rows for several columns, found in one pass (None without values)."""
    cols, probs = list(cols), list(probs)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("number")) for c in cols])
    found = grouped_quantiles(df.select(F.inline(entries)), "number", probs, ["column_name"]).collect()
    return {c: [None] * len(probs) for c in cols} | {r[0]: list(r[1:]) for r in found}
