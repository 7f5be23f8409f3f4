"""Mix sources to target weights by systematic sampling.

A source's share of the mix follows its weight. Each of its documents is then expected in the mix as often as
the source's target goes into its size. Summed up over the documents, from the longest to the shortest, these
expected copies rise past whole numbers; after a random start, a document is taken once for every whole number
that its own part passes. Neighbours in this order are nearly equal in size, so whatever the start, a source
misses its target by no more than about its longest document. Of a few random starts, the best one is used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import MapType

from casaflow.operators.joins import broadcast_if_small, join_null_safe
from casaflow.operators.rank import number_rows
from casaflow.session import work_dir

#: No document is taken more often than this.
MOST_COPIES = 3
#: Random starts are multiples of 1 / STARTS, which keeps sums with whole copies exact.
STARTS = 1024
#: Random starts drawn for each source; the one that comes nearest to the target counts.
DRAWS = 16


def count_words(text: Column) -> Column:
    """Number of words between ASCII white space; 0 without a text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("bigint")


def _before(rows: DataFrame, order: str, totals: list[str]) -> DataFrame:
    """Add ``before_<column>``, the sum of the rows earlier in ``order``, without a task that sees all rows."""
    work_dir(rows.sparkSession)
    ranged = rows.repartitionByRange(order).withColumn("_range", F.spark_partition_id()).checkpoint()
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    within = Window.partitionBy("_range").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    ranges = ranged.groupBy("_range").agg(*[F.sum(c).alias(c) for c in totals])
    ranges = ranges.select("_range", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_base_{c}") for c in totals])
    placed = ranged.select("*", *[F.coalesce(F.sum(c).over(within), F.lit(0)).alias(f"before_{c}") for c in totals])
    joined = placed.join(ranges, "_range")
    return joined.select(*rows.columns, *[(F.col(f"before_{c}") + F.col(f"_base_{c}")).alias(f"before_{c}") for c in totals])


def source_targets(sources: DataFrame, most_copies: int = MOST_COPIES) -> DataFrame:
    """Add ``target`` to one row per source with its ``source_size`` and whole-number ``weight``.

    The targets share the size of all sources by weight. None exceeds ``most_copies`` times its source's size;
    what a source can't take goes to the others, again by weight. Sorted by size for each unit of weight, the
    sources that reach this limit come first, so one pass of running sums finds them.
    """
    room = F.col("source_size") * most_copies
    ranked = _before(sources.withColumns({"_room": room, "_ratio": F.col("source_size") / F.col("weight")}),
                     "_ratio", ["_room", "weight"]).checkpoint()
    size, weight = ranked.agg(F.sum("source_size"), F.sum("weight")).first()
    size, weight = size or 0, weight or 0
    share = F.col("weight") * (F.lit(float(size)) - F.col("before__room"))
    full = F.col("_room") * (F.lit(float(weight)) - F.col("before_weight")) <= share
    taken, open_weight = ranked.agg(F.sum(F.when(full, F.col("_room"))), F.sum(F.when(~full, F.col("weight")))).first()
    unit = (size - (taken or 0)) / open_weight if open_weight else 0.0
    target = F.when(full, F.col("_room").cast("double")).otherwise(F.least(F.col("weight") * F.lit(unit), F.col("_room").cast("double")))
    return ranked.select(*sources.columns, target.alias("target"))


def plan_mix(documents: DataFrame, weights: DataFrame, most_copies: int = MOST_COPIES, seed: int = 0) -> DataFrame:
    """Say how often the mix takes each document.

    ``documents`` needs ``source`` and ``size``, in words or any other whole unit, and may have any other columns.
    ``weights`` has one row for each source: ``source`` and ``weight``, a whole number above 0. Added are
    ``source_size``, ``target`` (of the source) and ``copies``; columns that already have these names are replaced.

    * A null source is a source of its own. Sources without a weight are left out of the mix: no target, no copies.
    * A null size counts as 0. A source of size 0 has the target 0 and no copies.
    * Equal rows are documents of their own. The same rows, seed and weights give the same mix on every run.
    * An empty table gives an empty plan.
    """
    rows = documents.drop("source_size", "target", "copies", "_tie", "_place")
    rows = rows.withColumn("size", F.coalesce(F.col("size").cast("bigint"), F.lit(0)))
    sizes = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    known = join_null_safe(sizes, weights.select("source", F.col("weight").cast("bigint").alias("weight")), ["source"])
    targets = broadcast_if_small(source_targets(known, most_copies).select("source", "source_size", "target"))
    # Equal sizes come in a random but fixed order, so that no order of the ids shows in the sample.
    hashed = [f.name for f in rows.schema if not isinstance(f.dataType, MapType)]
    placed = number_rows(rows.withColumn("_tie", F.xxhash64(F.lit(seed), *hashed)),
                         [F.col("size").desc(), F.col("_tie").asc()], ["source"], "_place")
    planned = join_null_safe(placed, targets, ["source"], "left").withColumn(
        "_expected", F.col("target") / F.nullif(F.col("source_size"), F.lit(0)))

    def copies(start: Column) -> Column:
        passed = F.floor(F.col("_place") * F.col("_expected") + start) - F.floor((F.col("_place") - 1) * F.col("_expected") + start)
        return F.least(F.coalesce(passed, F.lit(0)), F.lit(most_copies)).cast("int")

    starts = [F.pmod(F.xxhash64(F.lit(seed), F.lit(draw), F.col("source")), F.lit(STARTS)) / STARTS for draw in range(DRAWS)]
    taken = planned.groupBy("source").agg(F.max("target").alias("target"), *[
        F.sum(F.col("size") * copies(start)).alias(f"_taken_{draw}") for draw, start in enumerate(starts)])
    misses = [F.struct(F.abs(F.col(f"_taken_{draw}") - F.col("target")).alias("miss"), start.alias("start")) for draw, start in enumerate(starts)]
    best = broadcast_if_small(taken.select("source", F.array_min(F.array(*misses))["start"].alias("_start")))
    found = join_null_safe(planned, best, ["source"])
    return found.select(*rows.columns, "source_size", "target", copies(F.col("_start")).alias("copies"))


def take_copies(planned: DataFrame) -> DataFrame:
    """The mix itself: every planned row as often as its ``copies`` say, without the columns of the plan."""
    copies = planned.where(F.col("copies") > 0).withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("copies"))))
    return copies.drop("_copy", "source_size", "target", "copies")
