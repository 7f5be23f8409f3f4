"""Duplicate listings: shared fingerprints and their connected components."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaflow.operators.components import connected_components

FINGERPRINT = ("snapshot_date", "latitude", "longitude", "rooms", "usable_area", "floor")


def fingerprint_groups(h: DataFrame, columns=FINGERPRINT) -> DataFrame:
    """Fingerprints shared by two or more distinct ids, with the sorted ids.

    Rows are first reduced to distinct (fingerprint, id) pairs, so a listing
    repeated over many rows adds one entry.
    """
    cols = list(columns)
    complete = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in cols])
    pairs = h.where(complete).select(*cols, "id").distinct()
    return (
        pairs.groupBy(*cols)
        .agg(F.count(F.lit(1)).alias("n_ids"), F.array_sort(F.collect_list("id")).alias("ids"))
        .where(F.col("n_ids") >= 2)
    )


def duplicate_clusters(h: DataFrame, columns=FINGERPRINT) -> DataFrame:
    """Ids linked through shared fingerprints in any week, grouped transitively.

    Each id is joined to the smallest id of its fingerprint (a star, never all
    pairs), so no fingerprint's ids are ever gathered in one row. Output: id,
    cluster_id (smallest id of its cluster) and cluster_size.
    """
    pairs = h.dropna(subset=list(columns)).select(*columns, "id").distinct()
    hubs = pairs.groupBy(*columns).agg(F.min("id").alias("hub"))
    edges = pairs.join(hubs, list(columns)).where(F.col("hub") != F.col("id")).select(F.col("id").alias("src"), F.col("hub").alias("dst"))
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).cast("int").alias("cluster_size"))
    return labels.join(sizes, "label").select(F.col("v").alias("id"), F.col("label").alias("cluster_id"),
                                              "cluster_size").where(F.col("cluster_size") >= 2)
