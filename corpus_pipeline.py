"""The training-data pipeline: judge, clean and pack a table of documents.

Each stage takes the session, the documents that the stage before it kept and the folder of the other
tables, and returns documents again; the last one returns their places in training sequences. Other columns
of the documents pass through whatever their names. An empty table gives an empty one at every stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.llm import line_dedup, near_dedup, packing, quality_rules, surrogates
from casaflow.llm.queries import END_ID, SEQUENCE_LENGTH
from casaflow.llm.tokens import default_tokenizer
from casaflow.session import scratch_path
from casaflow.sources.tables import read_table


def _bare(documents: DataFrame) -> DataFrame:
    """doc_id and text, with all other columns in one, so that no name clashes with those that a stage adds."""
    return documents.select("doc_id", "text", F.struct(*[c for c in documents.columns if c not in ("doc_id", "text")], F.lit(0).alias("_end")).alias("_other"))


def _like(documents: DataFrame, changed: DataFrame) -> DataFrame:
    """Changed bare documents with the columns they came with, and n_chars brought up to date (null without a text)."""
    changed = changed.select("doc_id", "text", "_other.*")
    if "n_chars" in documents.columns:
        changed = changed.withColumn("n_chars", F.length("text").cast(documents.schema["n_chars"].dataType))
    return changed.select(*documents.columns)


def drop_low_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that fail the base rule or are more likely bad than good.

    Null, empty and very short texts fail the base rule; repeated rows are judged alike.
    """
    path = scratch_path(spark, "measured")
    quality_rules.measure(_bare(docs), ["doc_id", "text", "_other"]).write.parquet(path)
    measured = spark.read.parquet(path)
    kept = quality_rules.judge(measured, quality_rules.fit(measured)).where("kept")
    return kept.select("doc_id", "text", "_other.*").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out runs of lines that stand in an earlier document, and documents with nothing else.

    Null texts stay null.
    """
    cleaned = line_dedup.remove_repeated_lines(_bare(docs))
    return _like(docs, cleaned.where((F.col("n_removed_lines") == 0) | F.col("text").rlike(r"[^\x20\x09-\x0D]")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates. Texts without words have none but equal rows."""
    return near_dedup.drop_near_duplicates(docs)


def replace_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put surrogates in the place of personal data."""
    return _like(docs, surrogates.replace_personal_data(_bare(docs), surrogates.secret_key()))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and give every piece its place in a training sequence."""
    pieces = packing.token_pieces(docs, default_tokenizer("byte_bpe_50k.json"), END_ID, SEQUENCE_LENGTH)
    return packing.pack(pieces, SEQUENCE_LENGTH)


STAGES = [
    ("quality rules", drop_low_quality),
    ("line dedup", drop_repeated_lines),
    ("near duplicates", drop_near_duplicates),
    ("personal data", replace_personal_data),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``, storing each one's result for the next."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
