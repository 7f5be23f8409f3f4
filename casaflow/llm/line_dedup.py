"""Remove lines that repeat elsewhere in the corpus, by overlapping windows of consecutive lines.

Every run of three consecutive lines is hashed. Where a window occurs more than once, its first
occurrence in (doc_id, line) order stays, and the lines that any later occurrence covers are removed.
A line goes only where an earlier line with the same text stands in the same window, so by following
those back, one copy of every line's text is always kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from casaflow.llm.identity import KEY, position, with_key
from casaflow.session import work_dir

WINDOW_LINES = 3


def _numbered_lines() -> dict:
    """The text's lines, and the places of those that hold a word."""
    return {"_lines": F.split("text", "\n"), "_places": F.filter(
        F.transform(F.split("text", "\n"), lambda line, i: F.when(line.rlike(r"[^\x20\x09-\x0D]"), i)), lambda i: i.isNotNull())}


def line_windows(documents: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """One row per window: its hash and, in ``at``, its document and the number of its first line.

    Lines are separated by line feeds. Only lines that hold a word are numbered and count for windows.
    Texts with fewer such lines than a window have none.
    """
    hashes = F.transform("_places", lambda i: F.xxhash64(F.get("_lines", i)))
    windows = F.transform(F.slice("_hashes", 1, F.size("_hashes") - (window_lines - 1)),
                          lambda first, i: F.xxhash64(first, *[F.get("_hashes", i + k) for k in range(1, window_lines)]))
    return (documents.where(F.col("text").isNotNull()).select(*KEY, "text").withColumns(_numbered_lines())
            .where(F.size("_places") >= window_lines).select(*KEY, hashes.alias("_hashes"))
            .select(*KEY, F.posexplode(windows).alias("line", "window"))
            .select("window", position("line").alias("at")))


def repeated_lines(documents: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """For each affected document, the numbers of the lines that later occurrences cover.

    First occurrences are found by a partial aggregation, so a window that a third of the corpus shares
    sends one row per task; the join after it is one that Spark can split where a window is frequent.
    Windows are stored, as finding them again costs more than reading them.
    """
    work_dir(documents.sparkSession)
    windows = line_windows(documents, window_lines).checkpoint()
    firsts = (windows.groupBy("window").agg(F.min("at").alias("first"), F.max("at").alias("last"))
              .where(F.col("first") != F.col("last")).drop("last"))
    later = windows.join(firsts, "window").where(F.col("at") != F.col("first"))
    covered = F.flatten(F.transform(F.collect_set("at.line"), lambda i: F.sequence(i, i + (window_lines - 1))))
    return (later.groupBy(*[F.col(f"at.{k}").alias(k) for k in KEY])
            .agg(F.array_distinct(covered).alias("_repeated")))


def remove_repeated_lines(documents: DataFrame, window_lines: int = WINDOW_LINES) -> DataFrame:
    """``documents`` with repeated lines taken out of their texts, and ``n_removed_lines`` added.

    ``documents`` needs doc_id and text; all other columns pass through, and an n_removed_lines of the
    input is replaced. Every row stays, even when no text is left (it is then empty). A null text stays
    null. Rows equal in doc_id and text are one document and lose the same lines.
    """
    keyed = with_key(documents)
    joined = keyed.join(repeated_lines(keyed, window_lines), list(KEY), "left")
    changed = F.col("_repeated").isNotNull()
    joined = joined.withColumns({name: F.when(changed, column) for name, column in _numbered_lines().items()})
    gone = F.transform("_repeated", lambda number: F.get("_places", number))
    kept = F.array_except(F.sequence(F.lit(0), F.size("_lines") - 1), gone)
    text = F.array_join(F.transform(kept, lambda i: F.get("_lines", i)), "\n")
    return (joined.withColumns({"text": F.when(changed, text).otherwise(F.col("text")),
                                "n_removed_lines": F.when(changed, F.size("_repeated")).otherwise(0)})
            .select(*documents.drop("n_removed_lines").columns, "n_removed_lines"))
