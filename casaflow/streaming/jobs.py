"""Streaming jobs over arriving snapshot rows and crawl pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from casaflow.operators import history as HI
from casaflow.sources import pages as P
from casaflow.sources import snapshots as S
from casaflow.sources.tables import spread_for_parsing

# Rows may arrive this long after their snapshot date.
LATE_ARRIVAL = "30 days"


def file_stream(spark: SparkSession, source_dir: str, schema, files_per_trigger: int | None = None) -> DataFrame:
    """Parquet files landing in ``source_dir`` as a stream, oldest file first."""
    reader = spark.readStream.schema(schema).option("latestFirst", "false")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")


def ingest_snapshot_stream(raw: DataFrame, history_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Type arriving apartment snapshot rows and append them to the history.

    The file sink commits each batch once (its log lives next to the data),
    so a restart from ``checkpoint`` neither loses nor repeats rows. A late
    row is written into the partition of its own snapshot date.
    """
    typed = S.apartment_history(raw)
    writer = (typed.writeStream.format("parquet").option("path", history_path)
              .option("checkpointLocation", checkpoint).partitionBy("snapshot_date").outputMode("append"))
    return _trigger(writer, available_now).start()


def _versions(spark: SparkSession, path: str) -> list[int]:
    """Committed version numbers (folders ``v=<batch id>`` with a success marker), ascending."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if name.startswith("v=") and fs.exists(jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")):
            out.append(int(name[2:]))
    return sorted(out)


def _latest_version(spark: SparkSession, path: str):
    """The newest committed version number of a versioned state table, or None."""
    versions = _versions(spark, path)
    return versions[-1] if versions else None


def read_state(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The newest committed version of the state table at ``path`` (empty if none)."""
    v = _latest_version(spark, path)
    if v is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(f"{path}/v={v}")


def _write_version(df: DataFrame, path: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(f"{path}/v={batch_id}")


def weekly_delta_stream(raw: DataFrame, delta_path: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch's per-(week, id) summary as its own delta.

    A delta holds (id, snapshot_date, n_rows, week_price, week_website) for
    the batch's rows and is written under the batch id, replacing any earlier
    attempt of that batch; so replays are harmless and nothing is rewritten
    as the history grows. Late rows simply add to their own week.
    """
    typed = S.apartment_history(raw)

    def write_delta(batch: DataFrame, batch_id: int) -> None:
        HI.weekly_listing_rows(batch).write.mode("overwrite").parquet(f"{delta_path}/batch={batch_id}")

    writer = typed.writeStream.foreachBatch(write_delta).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


DELTA_SCHEMA = "id string, snapshot_date date, n_rows bigint, week_price double, week_website string"


def read_deltas(spark: SparkSession, delta_path: str) -> DataFrame:
    """All committed weekly deltas, combined to one row per (id, snapshot_date)."""
    deltas = spark.read.schema(DELTA_SCHEMA).parquet(delta_path)
    return deltas.groupBy("id", "snapshot_date").agg(
        F.sum("n_rows").alias("n_rows"), F.min("week_price").alias("week_price"),
        F.min("week_website").alias("week_website"))


def weekly_counts(weekly_rows: DataFrame) -> DataFrame:
    """Rows and distinct listings per snapshot date from per-(id, week) rows."""
    return weekly_rows.groupBy("snapshot_date").agg(F.sum("n_rows").cast("bigint").alias("n_rows"),
                                                    F.count(F.lit(1)).alias("n_ids"))


def current_listings_stream(raw: DataFrame, state_path: str, checkpoint: str,
                            available_now: bool = True) -> StreamingQuery:
    """Merge arriving rows into the current-listings state, one version per batch.

    The merge is commutative and idempotent (see ``operators.history``), so
    late rows and re-run batches give the same table as a batch run.
    """
    typed = S.apartment_history(raw)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        prev_v = max([v for v in _versions(spark, state_path) if v < batch_id], default=None)
        prev = (spark.read.schema(HI.CURRENT_STATE_SCHEMA).parquet(f"{state_path}/v={prev_v}")
                if prev_v is not None else spark.createDataFrame([], HI.CURRENT_STATE_SCHEMA))
        _write_version(HI.merge_state(prev, HI.week_state(batch)), state_path, batch_id)

    writer = typed.writeStream.foreachBatch(upsert).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()


FIELD_COLUMNS = ["page_id", "offer_ids", "titles", "price_attrs", "price_texts", "vat_notes", "items", "map_urls"]


def page_extraction_stream(pages: DataFrame, fields_path: str, failed_path: str, checkpoint: str,
                           available_now: bool = True) -> StreamingQuery:
    """Parse detail pages as they are stored; count failed fetches on the side.

    Each batch writes its parsed pages and its failed-fetch count under the
    batch id, replacing any earlier attempt of the same batch, so a restart
    neither skips nor repeats a page.
    """
    detail = pages.where(F.col("page_kind") == "detail")

    def handle(batch: DataFrame, batch_id: int) -> None:
        good = P.good_pages(batch)
        P.extract_fields(spread_for_parsing(good.select("page_id", "html"))).select(*FIELD_COLUMNS) \
            .write.mode("overwrite").parquet(f"{fields_path}/batch={batch_id}")
        failed = batch.where((F.col("http_status") != 200) | F.col("html").isNull())
        failed.agg(F.lit(batch_id).alias("batch_id"), F.count(F.lit(1)).alias("n_failed")) \
            .write.mode("overwrite").parquet(f"{failed_path}/batch={batch_id}")

    writer = detail.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    return _trigger(writer, available_now).start()
