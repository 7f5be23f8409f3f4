"""Group spelling variants: words that differ in one letter from a much more frequent one.

One edit can't touch both of two disjoint chunks of a word. So of two words that differ by one inserted, deleted
or replaced letter, the longer one gives two chunks, its halves, and the shorter one has one of them among its
grams, at most one place further on. Words are joined on such a chunk and its place, and then compared in full.
Only grams in places where a chunk can match are made.

Where too many words share a chunk, the rest of each is split into two chunks again, and both must agree. This
repeats until the groups are small, so no common word part makes all its words be compared in pairs.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from casaflow.session import work_dir

LETTERS = r"[A-Za-zÀ-ÿ]+"
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
#: Groups with more pairs than this are split further.
MOST_PAIRS = 2500


def spelled_words(documents: DataFrame) -> DataFrame:
    """One row for each run of letters in the texts: doc_id and the word, with A to Z in lower case.

    Null and empty texts have no words.
    """
    plain = F.translate("text", _CAPITALS, _CAPITALS.lower())
    return documents.select("doc_id", F.explode(F.regexp_extract_all(plain, F.lit(LETTERS), F.lit(0))).alias("word"))


def count_spellings(words: DataFrame, least_letters: int = 6, least_uses: int = 5) -> DataFrame:
    """Distinct words with their number of uses ``n``, without short and rare ones."""
    long_enough = words.where(F.length("word") >= least_letters)
    return long_enough.groupBy("word").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= least_uses)


def _halved(rows: DataFrame) -> DataFrame:
    """Split each open part, from ``low`` to ``high``, in two: the edit lies in one, the other is a chunk to match."""
    middle = F.floor((F.col("low") + F.col("high")) / 2).cast("int")
    parts = F.array(F.struct(F.col("low"), middle.alias("high")), F.struct(middle.alias("low"), F.col("high")))
    return rows.select("word", "n", "full", F.inline(parts)).where(F.col("low") < F.col("high"))


def _chunk_key(after: Column) -> Column:
    """Hash of the places of the open part and of what stands before and after it."""
    return F.xxhash64("full", "low", "high", F.expr("substring(word, 1, low)"), F.substr("word", after + 1))


def near_words(spellings: DataFrame, most_pairs: int = MOST_PAIRS) -> DataFrame:
    """All pairs of words one letter apart, in both directions: word, n, near, near_n."""
    work_dir(spellings.sparkSession)
    length = F.length("word")
    whole = [F.lit(0).alias("low"), F.col("full").alias("high")]
    chunks = spellings.select("word", "n", length.alias("full")).select("word", "n", "full", *whole)
    # A word meets words of its own length and those with one letter more.
    grams = spellings.select("word", "n", F.explode(F.array(length, length + 1)).alias("full")).select("word", "n", "full", *whole)
    found = None
    while True:
        chunks = _halved(chunks).withColumn("key", _chunk_key(F.col("high")))
        grams = _halved(grams).withColumn("key", _chunk_key(F.col("high") + length - F.col("full")))
        sides = chunks.select("key", "low", "high", F.lit(1).alias("c"), F.lit(0).alias("g")).union(
            grams.select("key", "low", "high", F.lit(0), F.lit(1)))
        # An open part of one letter leaves few words to a group.
        large = (sides.groupBy("key", "low", "high").agg(F.sum("c").alias("c"), F.sum("g").alias("g"))
                 .where((F.col("c") * F.col("g") > most_pairs) & (F.col("high") - F.col("low") > 1)).select("key").checkpoint())
        left, right = chunks.join(large, "key", "left_anti"), grams.join(large, "key", "left_anti")
        right = right.select("key", F.col("word").alias("near"), F.col("n").alias("near_n"), F.length("word").alias("near_length"))
        pairs = left.join(right, "key").where(
            ((F.col("full") > F.col("near_length")) | (F.col("word") < F.col("near"))) & (F.levenshtein("word", "near", 1) == 1))
        pairs = pairs.select("word", "n", "near", "near_n").checkpoint()
        found = pairs if found is None else found.union(pairs)
        if large.isEmpty():
            break
        chunks, grams = (side.join(large, "key", "left_semi").checkpoint() for side in (chunks, grams))
    found = found.distinct()
    return found.union(found.select("near", "near_n", "word", "n"))


def _last_forms(forms: DataFrame) -> DataFrame:
    """Follow each word's form to the last one; every round doubles the steps taken."""
    roots = forms.select("word", F.col("form").alias("root")).checkpoint()
    while True:
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        joined = joined.checkpoint()
        roots = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return roots


def group_variants(words: DataFrame, least_letters: int = 6, least_uses: int = 5, dominance: int = 5) -> DataFrame:
    """One row for each distinct word of at least ``least_letters`` letters and ``least_uses`` rows in ``words``.

    ``n_near`` counts the other such words that differ by one letter. ``form`` is the most frequent of them (the
    first in code-point order among equals) if it is at least ``dominance`` times as frequent as the word, with
    ``form_n`` uses; otherwise the word is no variant, and both are null. ``root`` follows the forms to the last
    one, the word itself if it has none.

    Only the column ``word`` is read. Null words are left out; repeated rows are further uses; an empty table
    gives an empty result. Words are compared by code points, with no letters treated alike.
    """
    work_dir(words.sparkSession)
    spellings = count_spellings(words, least_letters, least_uses).checkpoint()
    best = near_words(spellings).groupBy("word").agg(
        F.count(F.lit(1)).alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("rank"), "near")).alias("best"))
    judged = spellings.join(best, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(-F.col("best.rank") >= dominance * F.col("n"), F.struct(F.col("best.near").alias("form"), (-F.col("best.rank")).alias("form_n"))).alias("f"))
    judged = judged.select("word", "n", "n_near", "f.form", "f.form_n").checkpoint()
    roots = _last_forms(judged.where(F.col("form").isNotNull()))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
