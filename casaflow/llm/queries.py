"""The operators applied to whole tables; each function takes the session and the tables' folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from casaflow.llm import byte_pairs, line_dedup, mixing, near_dedup, packing, quality_rules, sharding, span_dedup, surrogates, token_codes, vector_graph
from casaflow.llm.tokens import default_tokenizer
from casaflow.operators.rank import number_rows
from casaflow.session import scratch_path, work_dir
from casaflow.sources.tables import read_table

#: Ends every document in the packed and stored sequences.
END_ID = 2
SEQUENCE_LENGTH = 1024


def stored_tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Store all documents' token ids in directly addressable codes and read back where each one lies."""
    path = scratch_path(spark, "token-segments")
    token_codes.write_token_segments(read_table(spark, tables, "documents"), path, default_tokenizer("byte_bpe_50k.json"), END_ID)
    return token_codes.document_digests(spark, path)


def packed_sequences(spark: SparkSession, tables: str) -> DataFrame:
    """Pack all documents into as few training sequences of 1024 tokens as possible."""
    pieces = packing.token_pieces(read_table(spark, tables, "documents"), default_tokenizer("byte_bpe_50k.json"), END_ID, SEQUENCE_LENGTH)
    return packing.pack(pieces, SEQUENCE_LENGTH)


def byte_pair_round_trip(spark: SparkSession, tables: str) -> DataFrame:
    """Encode every document by byte-pair ranks and decode it again."""
    with open(default_tokenizer("byte_bpe_50k.tiktoken"), "rb") as ranks:
        lines = ranks.read().splitlines()
    return byte_pairs.encode_and_decode(read_table(spark, tables, "documents"), lines)


def size_shards(spark: SparkSession, tables: str) -> DataFrame:
    """Deal all documents into eight shards of nearly equal bytes."""
    sharded = sharding.shard_by_size(read_table(spark, tables, "documents"), 8)
    return sharded.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                          F.lit(None).cast("int").alias("grown_shard"))


def documents_without_repeated_lines(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with the lines taken out that repeat earlier runs of three lines."""
    return line_dedup.remove_repeated_lines(read_table(spark, tables, "documents"))


def documents_with_surrogates(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with personal data replaced; runs agree where SURROGATE_KEY is set."""
    return surrogates.replace_personal_data(read_table(spark, tables, "documents"), surrogates.secret_key())


def near_duplicate_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Group all documents whose distinct two-word shingles agree to 80 percent or more."""
    return near_dedup.near_duplicate_groups(read_table(spark, tables, "documents"), near_dedup.Rule(words=2))


def nearest_vectors(spark: SparkSession, tables: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth vector."""
    return vector_graph.nearest(read_table(spark, tables, "embeddings"), F.col("vec_id") % 100 == 0, 10)


def judged_documents(spark: SparkSession, tables: str) -> DataFrame:
    """Judge the quality of all documents by rules whose accuracies are estimated from all their votes."""
    measured = quality_rules.measure(read_table(spark, tables, "documents"), ["doc_id"]).checkpoint()
    judged = quality_rules.judge(measured, quality_rules.fit(measured))
    return judged.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "quality")


def documents_without_repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """All documents with the passages cut out that repeat earlier ones."""
    return span_dedup.remove_repeated_passages(read_table(spark, tables, "documents"))


def mixed_sources(spark: SparkSession, tables: str) -> DataFrame:
    """Mix all documents to weights of 1, 2 and 3, which the sources take in turn."""
    work_dir(spark)
    documents = read_table(spark, tables, "documents").select("doc_id", "source", mixing.count_words(F.col("text")).alias("size")).checkpoint()
    sources = number_rows(documents.select("source").distinct(), [F.col("source").asc_nulls_last()])
    planned = mixing.plan_mix(documents, sources.select("source", ((F.col("position") - 1) % 3 + 1).alias("weight")))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"), "source", "copies")
