"""Joins on a key that is frequent on both sides."""

from __future__ import annotations

from pyspark.sql import functions as F

from casaflow.operators.joins import spread_join


def test_pairs_of_one_key_are_made_in_several_tasks(spark):
    left = spark.createDataFrame([("XDEV", i) for i in range(30)] + [("X1", 1), (None, 2), ("X2", 3)], "id string, n int")
    right = spark.createDataFrame([("XDEV", f"unit{i}") for i in range(40)] + [("X1", "one"), (None, "none")], "link_id string, link string")
    joined = spread_join(left, right, "id", "link_id")
    want = sorted(tuple(r) for r in left.join(right, left["id"] == right["link_id"]).collect())
    assert sorted(tuple(r) for r in joined.collect()) == want and len(want) == 1201
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.shuffle.partitions": "16"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        tasks = joined.where("id = 'XDEV'").groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert len(tasks) > 4 and max(r["count"] for r in tasks) < 600
