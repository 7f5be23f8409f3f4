"""Row identity for jobs that split documents into parts and bring results back to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Names of the two identity columns; operators drop them before they return.
KEY = ("_doc", "_text_hash")
#: Stands for a null doc_id.
NO_ID = -(1 << 63)


def with_key(documents: DataFrame) -> DataFrame:
    """Add the identity of each row: its doc_id and a 64-bit hash of its text, neither ever null.

    Rows that agree in both are one document stored twice, and every result holds for all of them.
    A null doc_id orders before all others.
    """
    return documents.withColumns({
        KEY[0]: F.coalesce(F.col("doc_id").cast("bigint"), F.lit(NO_ID)),
        KEY[1]: F.xxhash64("text")})


def position(*more: str | Column) -> Column:
    """A struct that orders parts of documents over the whole corpus: by doc_id, text and ``more``."""
    return F.struct(*KEY, *more)
