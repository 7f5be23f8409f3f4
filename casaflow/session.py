"""Session helpers: a tuned local session and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark import SparkConf
from pyspark.sql import SparkSession

# Settings every job here relies on: ANSI mode (bad casts are caught with
# try_cast), UTC session time, AQE with skew-join splitting for hot listing
# IDs, and Arrow for the HTML extractor.
DEFAULT_CONF = {
    "spark.sql.ansi.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    # Pages can be tens of kilobytes each; smaller Arrow batches keep the
    # HTML extractor's memory per Python worker modest.
    "spark.sql.execution.arrow.maxRecordsPerBatch": "2000",
    "spark.sql.sources.partitionOverwriteMode": "dynamic",
    "spark.ui.enabled": "false",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "casaflow") -> SparkSession:
    """A local session with the settings above, for tests and small runs."""
    builder = SparkSession.builder.master(f"local[{cores}]").appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    builder = builder.config("spark.sql.shuffle.partitions", str(shuffle_partitions))
    return builder.getOrCreate()


def job_session(app: str = "casaflow") -> SparkSession:
    """A session on the master that spark-submit names, or a local one where there is none."""
    if not SparkConf().contains("spark.master"):
        return local_session(app=app)
    builder = SparkSession.builder.appName(app)
    for key, value in DEFAULT_CONF.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def work_dir(spark: SparkSession) -> str:
    """The shared folder for checkpoints and intermediate tables.

    This is ``spark.checkpoint.dir`` or the folder given to ``setCheckpointDir``; on a cluster it must
    name storage that all executors share, and leaving it unset there is an error. A session on one
    machine takes a new temporary folder instead.
    """
    sc = spark.sparkContext
    path = sc.getConf().get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if not re.match(r"local(\[|$)", sc.master):
            raise ValueError("Set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="casaflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(path)
    return path.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new path below the shared work folder for one run's intermediate table."""
    return f"{work_dir(spark)}/{name}-{uuid.uuid4().hex}"
