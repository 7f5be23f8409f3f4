"""Deal documents into shards of nearly equal size by sampled splitters.

Records are ordered by a hash of their text, so equal texts lie next to each other. Size-weighted
samples of that order give quantile boundaries, which range-partition the records; a range that still
holds too many is subdivided by its own quantiles. Running sums within each range and over the ranges'
totals then give every record its exact place in bytes, and the shards are cut there.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Sampled keys for each range.
SAMPLES_PER_RANGE = 100
#: A range is overfull beyond this multiple of the mean number of records.
OVERFULL = 2
#: Equal texts that take up to this part of a shard are never split over two shards.
WHOLE_GROUP_SHARE = 0.05
#: Low bits of a record's place that come from the record and not from its text.
_ROW_BITS = 24


def shard_by_size(documents: DataFrame, shards: int = 8, ranges: int | None = None) -> DataFrame:
    """doc_id, size, text_crc32, shard and slot of every document; shard sizes are nearly equal.

    Size is the text's UTF-8 bytes plus one; a null text is an empty one. Slots number a shard's
    documents from 0 without gaps. A shard is off its equal share by half a document at each end at
    most, or half a group of equal texts (WHOLE_GROUP_SHARE); larger groups of equal texts are split. Only doc_id and text
    are read, null and repeated ids are ordinary records, and an empty table gives no rows. ``ranges``
    sets how many tasks share the work; it defaults to spark.sql.shuffle.partitions.
    """
    spark = documents.sparkSession
    ranges = ranges or max(shards, int(spark.conf.get("spark.sql.shuffle.partitions")))
    text = F.coalesce("text", F.lit(""))
    records = (documents.select(F.col("doc_id").cast("bigint").alias("doc_id"),
                                (F.octet_length(text) + F.lit(1)).cast("bigint").alias("size"),
                                F.crc32(text).alias("text_crc32"), F.xxhash64(text).alias("text_hash"))
               .withColumn("row", F.monotonically_increasing_id()).checkpoint())
    low, high = F.lit((1 << _ROW_BITS) - 1).cast("bigint"), F.lit(-(1 << _ROW_BITS)).cast("bigint")
    records = records.withColumns({"group": F.shiftright("text_hash", _ROW_BITS),
                                   "place": F.col("text_hash").bitwiseAND(high).bitwiseOR(F.xxhash64("row").bitwiseAND(low))})
    n_records, total = records.agg(F.count("size"), F.sum("size")).first()
    if not n_records:
        return _result(records.withColumns({"shard": F.lit(0), "slot": F.lit(0)}))

    bounds = _splitters(records, ranges, n_records, total)
    ranged = records.withColumn("range", _range_of(F.col("place"), bounds))
    within = Window.partitionBy("range").orderBy("place", "row")
    running = within.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    totals = ranged.groupBy("range").agg(F.sum("size").alias("range_bytes"), F.count("size").alias("range_rows"))
    so_far = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = totals.select("range", (F.sum("range_bytes").over(so_far) - F.col("range_bytes")).alias("bytes_before"),
                           (F.sum("range_rows").over(so_far) - F.col("range_rows")).alias("rows_before"))
    placed = (ranged.withColumns({"begin": F.sum("size").over(running) - F.col("size"), "rank": F.row_number().over(within) - 1})
              .join(F.broadcast(before), "range")
              .select("doc_id", "size", "text_crc32", "group", (F.col("begin") + F.col("bytes_before")).alias("begin"),
                      (F.col("rank") + F.col("rows_before")).alias("rank")).checkpoint())

    cuts = _cuts(placed, shards, total)
    shard = sum((F.col("begin") >= cut).cast("int") for cut in cuts) if cuts else F.lit(0)
    sharded = placed.withColumn("shard", shard)
    firsts = sharded.groupBy("shard").agg(F.min("rank").alias("first_rank"))
    return _result(sharded.join(F.broadcast(firsts), "shard").withColumn("slot", F.col("rank") - F.col("first_rank")))


def _result(sharded: DataFrame) -> DataFrame:
    return sharded.select("doc_id", "size", "text_crc32", F.col("shard").cast("int").alias("shard"),
                          F.col("slot").cast("bigint").alias("slot"))


def _splitters(records: DataFrame, ranges: int, n_records: int, total: int) -> list[int]:
    """Boundaries between ranges: quantiles of a size-weighted sample, and more inside overfull ranges."""
    def inner(parts: int) -> list[float]:
        return [i / parts for i in range(1, parts)]

    if ranges < 2:
        return []
    chance = F.col("size") * F.lit(SAMPLES_PER_RANGE * ranges / total)
    sampled = records.where(F.rand(seed=17) < chance)
    bounds = sorted(set(sampled.agg(F.percentile_approx("place", inner(ranges), 100 * ranges)).first()[0] or []))
    most = OVERFULL * max(1, n_records // ranges)
    overfull = (records.groupBy(_range_of(F.col("place"), bounds).alias("range"))
                .agg(F.count("size").alias("n"), F.percentile_approx("place", inner(ranges), 100 * ranges).alias("inner"))
                .where(F.col("n") > most))
    # There are at most ranges / OVERFULL of them.
    for row in overfull.toLocalIterator():
        parts = -(-row["n"] // most)
        bounds += [row["inner"][i * ranges // parts - 1] for i in range(1, parts)]
    return sorted(set(bounds))


def _range_of(place: Column, bounds: list[int]) -> Column:
    """How many of the sorted bounds are at most ``place``, by binary search."""
    if not bounds:
        return F.lit(0)
    steps = [1 << i for i in reversed(range(len(bounds).bit_length()))]
    held = F.lit(bounds).cast("array<bigint>")
    return F.aggregate(F.lit(steps), F.lit(0), lambda at, step: F.when(F.get(held, at + step - 1) <= place, at + step).otherwise(at))


def _cuts(placed: DataFrame, shards: int, total: int) -> list[int]:
    """Byte positions where shards 1, 2, ... begin, moved to the nearer edge of the record or small group there."""
    even = [total * i // shards for i in range(1, shards)]
    if not even:
        return []
    end = F.col("begin") + F.col("size")
    at_cut = reduce(Column.__or__, [(F.col("begin") < cut) & (end > cut) for cut in even])
    records = placed.where(at_cut).select("group", "begin", end.alias("end")).collect()  # one for each cut at most
    groups = (placed.where(F.col("group").isin([row["group"] for row in records]))
              .groupBy("group").agg(F.min("begin").alias("begin"), F.max(end).alias("end")).collect())
    small = [row for row in groups if row["end"] - row["begin"] <= WHOLE_GROUP_SHARE * total / shards]
    cuts = []
    for cut in even:
        inside = next((row for row in [*small, *records] if row["begin"] < cut < row["end"]), None)
        cuts.append(cut if inside is None else min(inside["begin"], inside["end"], key=lambda edge: abs(edge - cut)))
    return cuts
