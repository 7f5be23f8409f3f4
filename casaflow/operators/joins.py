"""Join helpers: broadcast only behind a measured size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def broadcast_if_small(df: DataFrame, max_rows: int = 1_000_000) -> DataFrame:
    """``df`` marked for broadcast when it has at most ``max_rows`` rows.

    The count is taken first, so a side that grows with the data falls back to
    a shuffle join (with AQE's skew splitting) instead of being shipped whole
    to every executor.
    """
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df


def join_null_safe(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Equi-join on ``keys`` where null matches null; the keys appear once, from the left."""
    if not keys:
        raise ValueError("join_null_safe needs at least one key")
    r = right.select(*[F.col(c).alias(f"_r_{c}") if c in keys else F.col(c) for c in right.columns])
    cond = [left[k].eqNullSafe(r[f"_r_{k}"]) for k in keys]
    return left.join(r, cond, how).drop(*[f"_r_{k}" for k in keys])


def spread_join(left: DataFrame, right: DataFrame, left_key: str, right_key: str, parts: int = 16) -> DataFrame:
    """Inner join of keys that may be frequent on both sides, such as a developer's one ID for all its units.

    Each right row goes to one of ``parts`` tasks by its own hash, and each left row to all of them, so the pairs
    of one key are made in many tasks. The left side should be the one with fewer and narrower rows.
    """
    every = left.withColumn("_part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    one = right.withColumn("_own_part", F.pmod(F.xxhash64(*right.columns), F.lit(parts)).cast("int"))
    return every.join(one, (every[left_key] == one[right_key]) & (F.col("_part") == F.col("_own_part"))).drop("_part", "_own_part")


def hot_keys(df: DataFrame, key: str, min_rows: int) -> list:
    """Values of ``key`` held by at least ``min_rows`` rows (at most rows / min_rows of them)."""
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") >= min_rows)
    return [r[0] for r in counts.select(key).collect()]


def skew_split_join(left: DataFrame, right: DataFrame, key: str, how: str = "left",
                    hot_rows: int = 5_000_000) -> DataFrame:
    """Join ``left`` to ``right`` (one row per key) with hot keys handled apart.

    Keys of ``left`` holding at least ``hot_rows`` rows would put all their
    rows into one shuffle task. Their rows are joined to the matching right
    rows by broadcast (one right row per hot key, so the broadcast is at most
    rows / hot_rows rows), the remaining rows by an ordinary shuffle join.
    Every row is kept; the two parts are unioned.
    """
    hot = hot_keys(left, key, hot_rows)
    if not hot:
        return left.join(right, key, how)
    is_hot = F.col(key).isin(hot)
    hot_part = left.where(is_hot).join(F.broadcast(right.where(is_hot)), key, how)
    cold_part = left.where(~is_hot | F.col(key).isNull()).join(right.where(~is_hot), key, how)
    return hot_part.unionByName(cold_part)
