"""Jobs over documents against plain recomputation on small made-up rows, odd ones included.

All texts, addresses and numbers here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st

from casaflow.llm import (
    byte_pairs,
    line_dedup,
    near_dedup,
    packing,
    quality_rules,
    sharding,
    span_dedup,
    surrogates,
    token_codes,
    vector_graph,
)
from casaflow.llm.tokens import default_tokenizer
from casaflow.session import scratch_path

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, n_removed_lines string, extra int"
PROSE = "The quick brown fox ran over the hill, and nobody saw where it went after that night in the old town."


def words(n: int, seed: int) -> str:
    rng = np.random.default_rng(seed)
    return " ".join("".join(rng.choice(list("abcdefgh"), 5)) for _ in range(n))


ODD_TEXTS = [None, "", " ", "\n", "\n\n b\n\nc\n", "a", "word", "a  b", " x é é", "\x1c y \x1fz", "é \x85 d", "<|endoftext|> hi",
             "日本語のテキスト 🎉", PROSE, PROSE, PROSE + " Indeed.", words(3000, 1), "x" * 5000, "ab " * 700,
             "one line\ntwo line\nthree line\nfour line", "zero\none line\ntwo line\nthree line\nend"]


@pytest.fixture(scope="module")
def rows():
    return [(i, text, "clash", i) for i, text in enumerate(ODD_TEXTS)] + [(None, "no id here", None, None), (3, "\n", "clash", 3)]


@pytest.fixture(scope="module")
def documents(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="module")
def ids_of():
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(default_tokenizer("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@given(st.lists(st.integers(0, 2**32 - 1), max_size=1500), st.data())
def test_token_codes_give_back_any_token(ids, data):
    codes = token_codes.TokenCodes(token_codes.encode_ids(np.array(ids, np.uint32)))
    assert codes.run(0, len(ids)).tolist() == ids
    if ids:
        a = data.draw(st.integers(0, len(ids) - 1))
        b = data.draw(st.integers(a, len(ids)))
        assert codes[a] == ids[a]
        assert codes.run(a, b).tolist() == ids[a:b]


def test_stored_tokens_are_the_tokenizers(spark, documents, nothing, rows, ids_of):
    for frame, expected in ((documents, rows), (nothing, [])):
        path = scratch_path(spark, "test-tokens")
        token_codes.write_token_segments(frame, path, default_tokenizer("byte_bpe_50k.json"), 2)
        found = token_codes.document_digests(spark, path).collect()
        want = Counter((r[0], len(ids_of(r[1])) + 1, zlib.crc32(np.array([*ids_of(r[1]), 2], "<u4").tobytes())) for r in expected)
        assert Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in found) == want
        at = 0
        for r in sorted(found, key=lambda r: r.start):
            assert r.start == at
            at += r.n_tokens


def test_packing_is_gapless_and_tight(documents, nothing, rows, ids_of):
    tokenizer = default_tokenizer("byte_bpe_50k.json")
    found = packing.pack(packing.token_pieces(documents, tokenizer, 2, 64), 64).collect()
    sequences, lengths = defaultdict(list), Counter()
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
        lengths[r.doc_id] += r.length
    for own in sequences.values():
        at = 0
        for offset, length in sorted(own):
            assert offset == at
            at += length
        assert at <= 64
    want = Counter()
    for r in rows:
        want[r[0]] += len(ids_of(r[1])) + 1
    assert lengths == want
    assert len(sequences) <= sum(want.values()) / 64 * 1.1 + 1
    assert packing.pack(packing.token_pieces(nothing, tokenizer, 2, 64), 64).count() == 0


def test_sum_of_squares_opens_a_sequence_only_when_none_has_room():
    sequence, offset = packing.place_sum_of_squares(np.array([6, 4, 5, 5, 10]), 10)
    assert len(set(sequence.tolist())) == 3
    assert offset.tolist() == [0, 6, 0, 5, 0]


def test_byte_pairs_equal_the_library(documents, rows):
    import tiktoken

    with open(default_tokenizer("byte_bpe_50k.tiktoken"), "rb") as file:
        lines = file.read().splitlines()
    coder = byte_pairs.BytePairs(lines)
    library = tiktoken.Encoding("own", pat_str=byte_pairs.SPLIT_PATTERN, mergeable_ranks=coder.ranks, special_tokens={})
    want = Counter()
    for doc_id, text, *_ in rows:
        ids = library.encode_ordinary(text or "")
        want[doc_id, len(ids), hashlib.sha256(" ".join(map(str, ids)).encode()).hexdigest(),
             hashlib.sha256((text or "").encode()).hexdigest()] += 1
    assert Counter(map(tuple, byte_pairs.encode_and_decode(documents, lines).collect())) == want


def test_shards_have_nearly_equal_bytes(spark, documents, nothing, rows):
    many = spark.range(4000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'hot copy', repeat('x', cast(id % 97 AS int))) AS text")
    found = sharding.shard_by_size(many, 8).collect()
    sizes = Counter()
    for r in found:
        sizes[r.shard] += r.size
    assert len(found) == 4000
    assert max(sizes.values()) - min(sizes.values()) <= 0.05 * sum(sizes.values()) / 8
    for frame, n in ((documents, len(rows)), (nothing, 0)):
        slots = defaultdict(list)
        for r in sharding.shard_by_size(frame, 3).collect():
            slots[r.shard].append(r.slot)
        assert sum(map(len, slots.values())) == n
        assert all(sorted(own) == list(range(len(own))) for own in slots.values())


def test_repeated_lines_go_but_first_ones_stay(documents, nothing, rows):
    found = {r.doc_id: r for r in line_dedup.remove_repeated_lines(documents).collect()}
    assert found[20].text == "zero\nend"
    assert found[20].n_removed_lines == 3
    assert found[19].text == ODD_TEXTS[19]
    assert found[19].extra == 19
    assert found[0].text is None
    assert line_dedup.remove_repeated_lines(documents).count() == len(rows)
    assert line_dedup.remove_repeated_lines(nothing).count() == 0


def _text_hash(spark, text):
    return spark.createDataFrame([(text,)], "text string").selectExpr("xxhash64(text)").first()[0]


def test_pasted_passage_is_cut_out(spark, nothing):
    passage = words(40, 5) + ". " + words(30, 6) + ", " + words(20, 7) + "."
    texts = [words(50, 8) + " " + passage + " " + words(50, 9), words(60, 10) + " " + passage + " " + words(60, 11), words(300, 12), None]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r for r in span_dedup.remove_repeated_passages(documents).collect()}
    assert [found[i].text == texts[i] for i in range(4)] == [True, False, True, True]
    left = set(WORD.findall(found[1].text))
    assert len(left & set(WORD.findall(passage))) <= 30
    assert set(WORD.findall(texts[1])) - set(WORD.findall(passage)) <= left | set(WORD.findall(texts[1])[58:62] + WORD.findall(texts[1])[148:175])
    assert span_dedup.remove_repeated_passages(nothing).count() == 0


def test_the_last_sentence_of_a_passage_goes_too(spark):
    passage = f"{words(12, 50)}. {words(5, 51)}. {words(10, 52)}."
    texts = [f"{words(8, 53 + i)}. {passage} {words(8, 63 + i)}." for i in range(2)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in span_dedup.remove_repeated_passages(documents).collect()}
    assert found == {0: texts[0], 1: texts[1].replace(f"{passage} ", "")}


def test_any_passage_of_51_words_is_found(spark):
    passages = [words(51, 1000 + i) for i in range(150)]
    texts = [f"{words(30, 2000 + i)} {passages[i % 150]} {words(30, 3000 + i)}" for i in range(300)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = span_dedup.remove_repeated_passages(documents).where("n_removed_sentences > 0").collect()
    assert {r.doc_id for r in found} == set(range(150, 300))


def test_removed_passages_equal_brute_force(spark):
    rng = np.random.default_rng(4)
    pool = [" ".join(rng.choice(["red", "green", "blue", "grey", "pink"], rng.integers(1, 11))) + rng.choice([". ", "? ", "\n"]) for _ in range(40)]
    texts = ["".join(pool[k] for k in np.r_[at:at + 9, rng.integers(0, 40, 6)] % 40) for at in rng.integers(0, 40, 60)]
    made = [*enumerate([*texts, None, "", texts[3], " \n"]), (5, texts[5]), (5, texts[6]), (None, texts[7])]
    cuts, runs = {}, {}
    for row in sorted(set(made), key=lambda r: (-1 if r[0] is None else r[0], _text_hash(spark, r[1]))):
        data = np.frombuffer((row[1] or "").encode(), np.uint8)
        own = WORD.findall(row[1] or "")
        if not own:
            continue
        begins = span_dedup.sentences(data, np.array([0, len(data)]))[3]
        spans = []
        for i in range(len(begins) - 1):
            ends = [j for j in range(i + 2, len(begins)) if begins[j] - begins[i] >= span_dedup.SPAN_WORDS]
            # The shortest run from here, and those that are the shortest ones up to where they end.
            spans += [(i, j) for j in ends if j == ends[0] or j < i + 3 or begins[j] - begins[i + 1] < span_dedup.SPAN_WORDS]
        gone = set()
        for i, j in spans:
            if runs.setdefault(tuple(own[begins[i]:begins[j]]), (row, i)) != (row, i):
                gone |= set(range(i, j))
        cuts[row] = len(gone)
    frame = spark.createDataFrame(made, "doc_id bigint, text string")
    found = span_dedup.remove_repeated_passages(frame.withColumn("whole", frame.text)).collect()
    assert Counter((r.doc_id, r.whole, r.n_removed_sentences) for r in found) == Counter((*r, cuts.get(r, 0)) for r in made)
    assert 0 < sum(cuts.values())


def test_near_duplicates_equal_brute_force(spark, documents, nothing):
    base = words(60, 20).split()
    made = []
    for i in range(60):
        own, rng = list(base if i < 40 else words(60, 30 + i // 4).split()), np.random.default_rng(i)
        for k in rng.choice(60, i % 5, replace=False):
            own[k] = f"new{rng.integers(50)}"
        made.append((i, " ".join(own).upper() if i % 7 == 0 else " ".join(own)))
    made += [(100, None), (101, " "), (102, "single"), (103, "SINGLE")]
    sets = {}
    for i, text in made:
        own = WORD.findall((text or "").lower())
        sets[i] = set(zip(own, own[1:], strict=False)) or ({tuple(own)} if own else set())
    first = {i: i for i in sets}
    changed = True
    while changed:
        changed = False
        for a in sets:
            for b in sets:
                if first[a] < first[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    first[b], changed = first[a], True
                if first[b] < first[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]) > 0:
                    first[a], changed = first[b], True
    frame = spark.createDataFrame(made, "doc_id bigint, text string")
    found = near_dedup.near_duplicate_groups(frame, near_dedup.Rule(words=2)).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in found} == {i: (len(sets[i]), first[i], first[i] == i) for i in sets}
    assert near_dedup.drop_near_duplicates(documents).columns == documents.columns
    assert near_dedup.near_duplicate_groups(nothing).count() == 0


def test_documents_without_ids_stay_apart(spark):
    # These made-up texts have the same crc32.
    texts = ["plumless", "buckeroo"]
    assert len({zlib.crc32(text.encode()) for text in texts}) == 1
    documents = spark.createDataFrame([(None, text) for text in texts], "doc_id bigint, text string")
    assert {r.text for r in near_dedup.drop_near_duplicates(documents).collect()} == set(texts)


def test_surrogates_are_consistent_and_distinct(spark, documents, nothing, rows):
    texts = ["Write to ann.lee@mail.example or call +1 (555) 010-2030. Mrs. Anna Petrova agreed.",
             "ann.lee@mail.example, 10.1.2.3, card 4000 1234 5678 9010; Herr Petrova, Госпожа Иванова", "Nothing to see.", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in surrogates.replace_personal_data(frame, "key").collect()}
    mail = re.compile(r"\S+@[\w.]+\w")
    assert mail.findall(found[0]) == mail.findall(found[1]) != ["ann.lee@mail.example"]
    assert re.search(r"\+1 \(\d{3}\) \d{3}-\d{4}\. Mrs\. \w+na \w+ler agreed\.$", found[0])
    assert re.search(r"card \d{4} \d{4} \d{4} \d{4}; Herr \w+ler, Госпожа \w+ленко$", found[1])
    assert re.search(r"(\w+ler) agreed", found[0])[1] == re.search(r"Herr (\w+ler)", found[1])[1]
    for value in ("ann.lee", "010-2030", "Petrova", "10.1.2.3", "4000 1234", "Иванова"):
        assert value not in found[0] + found[1]
    assert found[2:] == texts[2:] if isinstance(found, list) else [found[2], found[3]] == texts[2:]
    assert surrogates.replace_personal_data(documents, "key").count() == len(rows)
    assert surrogates.replace_personal_data(nothing, "key").count() == 0


def test_whole_names_and_their_later_mentions_go(spark):
    # All names are made up for the test.
    texts = ["Mr. J. Smith came. The hill is green.", "Mr John Paul Smith came.", "Frau Dr. Müller kam. Der Berg ist hoch.",
             "Mrs Anna Petrova spoke. Then Petrova left, and Anna Petrova's son, A. Petrova, too. Nobody Else did.",
             "Herr Prof. Dr. Karl von Stein-Adler, Mr O'Neil", "Mr Smith I saw."]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    rows = {r.doc_id: r for r in surrogates.replace_personal_data(frame, "key").collect()}
    found = {i: r.text for i, r in rows.items()}
    assert not re.search("Smith|John|Paul|Müller|Anna|Petrova|Karl|Stein|Adler|Neil|J[.]", " ".join(found.values()))
    assert re.fullmatch(r"Mr\. [A-Z]\. \w+ler came\. The hill is green\.", found[0])
    assert re.fullmatch(r"Mr \w+n \w+n (\w+ler) came\.", found[1])[1] == re.search(r"\w+ler", found[0])[0]
    assert re.fullmatch(r"Frau Dr\. \w+ler kam\. Der Berg ist hoch\.", found[2])
    assert re.fullmatch(r"Mrs (\w+na) (\w+ler) spoke\. Then \2 left, and \1 \2's son, [B-Z]\. \2, too\. Nobody Else did\.", found[3])
    assert rows[3].n_replaced == 5
    assert re.fullmatch(r"Herr Prof\. Dr\. \w+n von \w+ler-\w+ler, Mr [A-Z]'\w+ler", found[4])
    assert re.fullmatch(r"Mr \w+ler I saw\.", found[5])


def test_national_phone_numbers_go_and_other_numbers_stay(spark):
    # All numbers are made up for the test.
    german = ["0171 2345678", "0171/234 56 78", "030 1234567", "(030) 12345678"]
    french = ["01 23 45 67 89", "01.23.45.67.89"]
    spanish = ["612 345 678", "612 34 56 78", "91 234 56 78"]
    others = ["06 12345678", "020 7946 0958", "347 1234567", "210 1234567", "8 (912) 345-67-89"]
    phones = german + french + spanish + others
    pair = "0171 2345678 0171 7654321 01 23 45 67 89 24"
    rest = ["01.02.2024 10:30", "2024-01-02 03:04:05", "1 612 345 678", "612.345.678", "0-306-40615-2", "0.123 456", "100 200"]
    frame = spark.createDataFrame([(i, f"Tel. {x}, now") for i, x in enumerate([*phones, *rest, pair])], "doc_id bigint, text string")
    found = {r.doc_id: r.text for r in surrogates.replace_personal_data(frame, "key").collect()}
    for i, number in enumerate(phones):
        assert number not in found[i]
        assert re.sub(r"\d", "0", found[i]) == re.sub(r"\d", "0", f"Tel. {number}, now")
    assert [found[len(phones) + i] for i in range(len(rest))] == [f"Tel. {x}, now" for x in rest]
    assert not re.search("2345678|7654321|23 45", found[len(phones + rest)])


def test_as_many_neighbours_as_asked_for(spark):
    points = np.random.default_rng(3).normal(size=(400, 8)).tolist()
    vectors = spark.createDataFrame(list(enumerate(points)), "vec_id bigint, embedding array<double>")
    found = vector_graph.nearest(vectors, "vec_id < 3", neighbours=200).groupBy("query_id").count().collect()
    assert {r.query_id: r["count"] for r in found} == {0: 200, 1: 200, 2: 200}


def test_surrogates_never_collide(spark):
    # Three-digit numbers stand close together, so that many draws collide at first.
    frame = spark.range(300).selectExpr("concat('card:', lpad(id, 4, '0')) AS entity")
    found = surrogates.surrogate_table(frame, "key").collect()
    assert len({r.surrogate for r in found}) == 300
    assert not {r.surrogate for r in found} & {r.entity[5:] for r in found}


def test_measures_count_whole_texts(documents, rows):
    for r in quality_rules.measure(documents).collect():
        own, text = WORD.findall(r.text or ""), r.text or ""
        windows = Counter(zip(*[own[k:] for k in range(5)], strict=False))
        covered = {i + k for i in range(len(own) - 4) if windows[tuple(own[i:i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(own), sum(map(len, own)), sum(c in "#*$%&|<>" for c in text))
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered))


def test_vote_model_finds_hidden_classes():
    rng = np.random.default_rng(0)
    good = rng.random(20_000) < 0.8
    # Each made-up rule catches some bad documents and rarely blames a good one.
    votes = np.stack([np.where(rng.random(20_000) < np.where(good, 0.02, hit), -1, np.where(rng.random(20_000) < 0.7, 1, 0))
                      for hit in (0.6, 0.5, 0.7, 0.6, 0.5)], 1)
    patterns, place, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    model = quality_rules.fit_votes(patterns, counts)
    score = model.prior + sum(np.array(w)[1 - votes[:, i]] for i, w in enumerate(model.weights))
    assert ((score > 0) == good).mean() > 0.95


def test_quality_agrees_with_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    measured = quality_rules.measure(spark.read.parquet(f"{folder}/documents.parquet"), ["doc_id"]).checkpoint()
    judged = quality_rules.judge(measured, quality_rules.fit(measured)).where("NOT base_failed")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    right = [r.kept == (r[1] == 1) for r in judged.withColumnRenamed("quality", "p").join(labels, "doc_id").select("kept", "quality").collect()]
    assert np.mean(right) > 0.95
