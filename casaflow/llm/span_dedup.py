"""Remove passages that repeat elsewhere in the corpus, by sliding spans of consecutive sentences.

A sentence ends at a full stop, question or exclamation mark or a line's end. Long sentences also end
after anchor words, the ones of lowest hash among their neighbours, so that a passage pasted into running
text is cut at the same places as its original. Every run of several consecutive sentences is hashed. Where a run occurs
more than once, its first occurrence in (doc_id, position) order stays, and the sentences that any later
occurrence covers are removed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType

from casaflow.llm.bytes_of_text import hash_spans, mix, text_slices, word_spans
from casaflow.llm.identity import KEY, position, with_key

#: A span holds at least so many sentences and words. Shorter repetitions are ordinary language.
SPAN_SENTENCES = 2
SPAN_WORDS = 16
#: Of so many words in a row, at least one ends a sentence. With 12, any 51 words hold a whole span that is
#: cut alike wherever they stand: 12 words at most before the first such cut, 27 in the span, 12 after it.
ANCHOR_WORDS = 12
#: A span with more than one in so many of all rows is dealt to several tasks; at most so many spans are broadcast.
FREQUENT = 20_000
#: Share of the documents that tells which spans are frequent.
PLANNING_SHARE = 0.02

_END_MARKS = np.isin(np.arange(256), list(b".!?"))


def _anchors(hashes: np.ndarray, closes: np.ndarray) -> np.ndarray:
    """The last word of lowest hash in each window of ``ANCHOR_WORDS`` words that holds no sentence's end."""
    if len(hashes) < ANCHOR_WORDS:
        return np.zeros(0, np.int64)
    ended = np.r_[0, np.cumsum(closes)]
    free = np.flatnonzero(ended[ANCHOR_WORDS:] == ended[:-ANCHOR_WORDS])
    windows = np.lib.stride_tricks.sliding_window_view(hashes, ANCHOR_WORDS)[free]
    return free + ANCHOR_WORDS - 1 - windows[:, ::-1].argmin(1)


def sentences(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """The words of some texts and their sentences.

    Returns the words' starts, ends and hashes, the first word of each sentence (and one more at the end),
    and the number of sentences before each text (and one more).
    """
    starts, ends, first = word_spans(data, offsets)
    hashes = hash_spans(data, starts, ends)
    breaks = np.r_[0, np.cumsum(data == 10)]
    closes = _END_MARKS[data[ends - 1]]
    closes[:-1] |= breaks[starts[1:]] > breaks[ends[:-1]]
    closes[first[1:][first[1:] > 0] - 1] = True
    closes[_anchors(hashes, closes)] = True
    begins = np.r_[0, np.flatnonzero(closes) + 1]
    return starts, ends, hashes, begins, np.searchsorted(begins, first)


def _spans(words: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, ...]:
    """Hash, first sentence and number of sentences of each span of one text, and its longer runs.

    A span starts at every sentence and is the shortest run that is long enough. Its longer runs have one
    more sentence each and are the shortest ones that end where they do, so that the last sentences of a
    repeated passage are covered too. Returned are their number for each span and the hashes of them all.
    """
    starts = begins[:-1] - begins[0]
    stops = begins[1:] - begins[0]
    last = np.maximum(np.arange(len(starts)) + SPAN_SENTENCES - 1, np.searchsorted(stops, starts + SPAN_WORDS))
    there = np.flatnonzero(last < len(stops))
    last = last[there]
    more = np.maximum(np.r_[last[1:], len(stops)] - last - 1, 0)[:len(last)]
    # Sums of hashes that depend on the place in the text become equal again when divided by the start's factor.
    factor = np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(words), 0xD6E8FEB86659FD93, np.uint64)])
    inverse = np.multiply.accumulate(np.r_[np.uint64(1), np.full(len(words), pow(0xD6E8FEB86659FD93, -1, 1 << 64), np.uint64)])
    sums = np.r_[np.uint64(0), np.cumsum(words * factor[:-1], dtype=np.uint64)]

    def run_hash(first: np.ndarray, last: np.ndarray) -> np.ndarray:
        return mix((sums[stops[last]] - sums[starts[first]]) * inverse[starts[first]])

    step = np.arange(more.sum()) - np.repeat(np.cumsum(more) - more, more) + 1
    return (run_hash(there, last), there, last - there + 1, more,
            run_hash(np.repeat(there, more), np.repeat(last, more) + step))


def sentence_spans(documents: DataFrame) -> DataFrame:
    """One row per span: its hash, its first sentence, how many it covers, and the hashes of its longer runs."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                _, _, words, begins, before = sentences(data, offsets)
                found = [_spans(words[begins[a]:begins[b]], begins[a:b + 1]) if b > a else None
                         for a, b in zip(before[:-1], before[1:], strict=True)]
                held = [i for i, x in enumerate(found) if x is not None and len(x[0])]
                if held:
                    doc = pa.array(np.repeat(held, [len(found[i][0]) for i in held]))
                    span, sentence, covers, more, longer = (np.concatenate([found[i][k] for i in held]) for k in range(5))
                    ends = pa.array(np.r_[0, np.cumsum(more)], pa.int32())
                    yield pa.RecordBatch.from_pydict({
                        **{name: rows.column(name).take(doc) for name in KEY}, "span": span.view(np.int64),
                        "sentence": pa.array(sentence, pa.int32()), "covers": pa.array(covers, pa.int32()),
                        "longer": pa.ListArray.from_arrays(ends, pa.array(longer.view(np.int64)), mask=pa.array(more == 0))})

    longs = ", ".join(f"{name} bigint" for name in (*KEY, "span"))
    return documents.select(*KEY, "text").mapInArrow(cut, f"{longs}, sentence int, covers int, longer array<bigint>")


def frequent_spans(spans: DataFrame) -> DataFrame:
    """The spans that hold at least one in ``FREQUENT`` of the rows, and over how many ``pieces`` to deal each.

    There can't be more than ``FREQUENT`` of them, however large the table is.
    """
    counted = spans.groupBy("span").agg(F.count("*").alias("n")).where(F.col("n") > 1).checkpoint()
    share = max(1.0, (counted.agg(F.sum("n")).first()[0] or 0) / FREQUENT)
    return counted.where(F.col("n") > share).select("span", F.ceil(F.col("n") / share).cast("int").alias("pieces"))


def with_first_places(runs: DataFrame, frequent: DataFrame) -> DataFrame:
    """Those of ``runs`` whose span occurs more than once, with the ``first`` place of the span.

    All rows are shuffled once, by span. The rows of a frequent span are dealt to many tasks, and the first
    places found there are then compared with each other.
    """
    piece = F.pmod(F.hash(*KEY), F.col("pieces"))
    dealt = runs.join(F.broadcast(frequent), "span", "left").withColumn("piece", F.coalesce(piece, F.lit(0)))
    group = Window.partitionBy("span", "piece")
    found = (dealt.withColumns({"first": F.min(position("sentence")).over(group), "n": F.count("*").over(group)})
             .where((F.col("n") > 1) | F.col("pieces").isNotNull()).drop("n", "piece").checkpoint())
    firsts = (found.where(F.col("pieces").isNotNull()).groupBy("span")
              .agg(F.min("first").alias("over_all")))
    return (found.join(F.broadcast(firsts), "span", "left")
            .withColumn("first", F.coalesce("over_all", "first")).drop("over_all", "pieces"))


def remove_repeated_passages(documents: DataFrame) -> DataFrame:
    """``documents`` with repeated passages cut out of their texts, and ``n_removed_sentences`` added.

    ``documents`` needs doc_id and text; all other columns pass through, and an n_removed_sentences of the
    input is replaced. Every row stays, even when no text is left (it is then empty). Null texts stay null.
    Rows equal in doc_id and text are one document and lose the same passages. An empty table gives an empty one.
    """
    keyed = with_key(documents)
    # Which spans are very frequent only decides how rows are dealt to tasks, so some documents can tell.
    sampled = sentence_spans(keyed.sample(PLANNING_SHARE, seed=1)).select("span")
    again = with_first_places(sentence_spans(keyed), frequent_spans(sampled))
    # A longer run repeats only where the span that it begins with does.
    longer = (again.select(*KEY, "sentence", "covers", F.posexplode("longer").alias("more", "span"))
              .withColumn("covers", F.col("covers") + F.col("more") + 1).drop("more"))
    longer = with_first_places(longer, frequent_spans(longer.select("span")))
    places = [*KEY, "sentence", "covers", "first"]
    later = (again.select(*places).unionByName(longer.select(*places))
             .where(position("sentence") != F.col("first")))
    covered = F.array_distinct(F.flatten(F.collect_set(F.sequence("sentence", F.col("sentence") + F.col("covers") - 1))))
    gone = later.groupBy(*KEY).agg(covered.alias("_gone"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, data, offsets in text_slices(batch, "text"):
                removed = rows.column("_gone").to_pylist()
                texts, counts = rows.column("text").to_pylist(), [len(x or ()) for x in removed]
                starts, _, _, begins, before = sentences(data, offsets)
                edges = np.r_[starts, len(data)][begins]
                raw = data.tobytes()
                for i in np.flatnonzero(counts):
                    own = edges[before[i]:before[i + 1] + 1].copy()
                    own[-1] = offsets[i + 1]
                    kept = np.setdiff1d(np.arange(len(own) - 1), removed[i])
                    head = raw[offsets[i]:own[0]] if len(kept) else b""
                    texts[i] = (head + b"".join(raw[own[k]:own[k + 1]] for k in kept)).decode("utf-8", "replace")
                columns = {name: rows.column(name) for name in kept_columns} | {"text": pa.array(texts, pa.string())}
                yield pa.RecordBatch.from_pydict(columns | {"n_removed_sentences": pa.array(counts, pa.int32())})

    documents = documents.drop("n_removed_sentences")
    kept_columns = documents.columns
    return (keyed.join(gone, list(KEY), "left").select(*kept_columns, "_gone")
            .mapInArrow(cut, documents.schema.add("n_removed_sentences", IntegerType())))
