"""Rows that no other row of their group beats: cheap, large and high on some coarse scales at once."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Parts of a group whose fronts are found first, each by itself.
PARTS = 64


def _unbeaten(rows: DataFrame, within: list[str], low: str, high: str, scales: list[str]) -> DataFrame:
    """Rows for which none before them, from the cheapest on, is as large. Equal rows must be one."""
    order = [F.col(low).asc(), F.col(high).desc(), *[F.col(s).desc() for s in scales]]
    before = Window.partitionBy(*within).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    largest = rows.withColumn("_largest", F.max(high).over(before))
    return largest.where(F.col("_largest").isNull() | (F.col("_largest") < F.col(high))).drop("_largest")


def trade_offs(rows: DataFrame, group: str, low: str, high: str, scales: list[str]) -> DataFrame:
    """The distinct combinations of ``group``, ``low``, ``high`` and ``scales`` that no other of the group beats.

    One beats another if ``low`` is no greater and ``high`` and all ``scales`` are no smaller. Rows with a null
    among these columns are left out. ``scales`` have few distinct values, such as years or yes and no.

    Rows that are equal on the scales are compared first, in many parts of each group, which leaves few. Each of
    these then also stands for itself on every lower step of the scales, and is beaten if it is on its own step.
    """
    columns = [group, low, high, *scales]
    found = rows.select(*columns).dropna().distinct().withColumn("_part", F.pmod(F.xxhash64(low, high), F.lit(PARTS)))
    found = _unbeaten(found, [group, *scales, "_part"], low, high, scales).drop("_part")
    found = _unbeaten(found, [group, *scales], low, high, scales)
    steps = found.select(F.col(group).alias("_group"), *[F.col(s).alias(f"_{s}") for s in scales]).distinct()
    reached = reduce(lambda a, b: a & b, [F.col(s) >= F.col(f"_{s}") for s in scales], F.col(group) == F.col("_group"))
    own = reduce(lambda a, b: a & b, [F.col(s) == F.col(f"_{s}") for s in scales])
    compared = _unbeaten(found.join(steps, reached), ["_group", *[f"_{s}" for s in scales]], low, high, scales)
    return compared.where(own).select(*columns)
