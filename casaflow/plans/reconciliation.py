"""Comparison of the snapshots built from stored pages with the weekly files of the same dates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.operators.clean import string_columns, trim_text_columns
from casaflow.plans.crawl import snapshot_from_pages
from casaflow.plans.history import apartment_history, house_history

KEYS = ["id", "snapshot_date"]


def _comparable(rows: DataFrame) -> DataFrame:
    """Rows with an ID: text trimmed, empty text null, prices in whole cents."""
    tidy = trim_text_columns(rows, string_columns(rows), empty_to_null=True).where(F.col("id").isNotNull())
    return tidy.withColumns({c: F.round(c, 2) for c in ("price", "total_price")})


def reconcile(pages: DataFrame, files: DataFrame) -> DataFrame:
    """Per date of ``pages`` and column, how many values agree, differ or stand on one side only.

    ``files`` may hold several rows per ID and date; each column then takes its smallest value.
    """
    columns = [c for c in pages.columns if c != "snapshot_date"]
    pages = _comparable(pages)
    dates = pages.select("snapshot_date").distinct()
    records = (_comparable(files.select(*pages.columns)).join(dates, "snapshot_date", "left_semi")
               .groupBy(*KEYS).agg(*[F.min(c).alias(c) for c in columns if c != "id"]))
    left = pages.select(*[F.col(c).alias(f"page_{c}") for c in pages.columns])
    right = records.select(*[F.col(c).alias(f"file_{c}") for c in pages.columns])
    paired = left.join(right, (F.col("page_id") == F.col("file_id")) & (F.col("page_snapshot_date") == F.col("file_snapshot_date")), "full")
    counts = []
    for c in columns:
        page, file = F.col(f"page_{c}"), F.col(f"file_{c}")
        counts.append(F.struct(F.count_if(page == file).alias("n_equal"), F.count_if(page != file).alias("n_differ"),
                               F.count_if(page.isNotNull() & file.isNull()).alias("n_only_pages"),
                               F.count_if(page.isNull() & file.isNotNull()).alias("n_only_files")).alias(c))
    wide = paired.groupBy(F.coalesce("page_snapshot_date", "file_snapshot_date").alias("snapshot_date")).agg(*counts)
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("n")) for c in columns])
    return wide.select("snapshot_date", F.inline(entries)).select("snapshot_date", "column_name", "n.*")


def snapshot_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Whether page-built snapshots can replace the weekly files: agreement per kind, date and column."""
    kinds = {"apartment": apartment_history, "house": house_history}
    apartments, houses = [
        reconcile(snapshot_from_pages(spark, base_dir, kind), history(spark, base_dir)).select(F.lit(kind).alias("property_kind"), "*")
        for kind, history in kinds.items()]
    return apartments.unionByName(houses)
