"""Corpus operators against brute force, exact round trips and the tokenizer libraries."""

import collections
import hashlib
import os
import random
import re
import weakref
import zlib
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adpulse.llm import queries as q
from adpulse.llm.byte_pair import encoded
from adpulse.llm.collection_index import shared_starts
from adpulse.llm.decontamination import benchmark_passages, without_benchmark
from adpulse.llm.fingerprints import changed_paragraphs, compared_with_edits, fingerprints, likeness
from adpulse.llm.language_model import language_model_scores
from adpulse.llm.near_duplicates import near_duplicates, without_near_duplicates
from adpulse.llm.pretokens import kept_with
from adpulse.llm.quality import quality_scores
from adpulse.llm.repeated_spans import cut_repeats, without_repeats
from adpulse.llm.sharding import edited_map, sharded
from adpulse.llm.token_counts import PieceCounter, token_counts
from adpulse.llm.token_files import read_tokens, write_tokens
from adpulse.session import checkpoint_root

SCHEMA = "doc_id long, text string, node string, score string"


def _prose(seed, n):
    rng = random.Random(seed)
    return " ".join("".join(rng.choice("aeiourstln") for _ in range(rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Made-up texts: near copies, repeats, ties, nulls, an empty and a very long one."""
    long = _prose(1, 120)
    near = long.replace(long.split()[60], "changed", 1)
    return [(1, long), (2, near), (3, long), (3, long), (4, None), (5, ""), (6, " \n "), (None, long), (None, None),
            (7, "one two"), (8, "One two"), (9, _prose(2, 40) + "\n" + long[:300]), (10, _prose(3, 30_000)),
            (11, "é漢字 <|endoftext|> ▁ x  y"), (12, "ab " * 200)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    """The texts with two further columns whose names operators use themselves."""
    return spark.createDataFrame([(*r, "n", "s") for r in rows], SCHEMA)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], SCHEMA)


def _file(name):
    return q.tokenizer_file(name)


def _sets(texts, size):
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        yield {tuple(w[i:i + size]) for i in range(max(1, len(w) - size + 1))} if w else set()


def test_components_match_all_pairs(spark, sf):
    rows = spark.read.parquet(f"{sf}/documents.parquet").select("doc_id", "text").orderBy("doc_id").collect()
    sets = dict(zip((r.doc_id for r in rows), _sets((r.text for r in rows), 3), strict=True))
    label = {i: i for i in sets}
    for i in sets:
        for j in range(i):
            if min(len(sets[i]), len(sets[j])) * 100 >= 85 * max(len(sets[i]), len(sets[j]), 1) and \
                    100 * len(sets[i] & sets[j]) >= 85 * len(sets[i] | sets[j]):
                a, b = sorted((label[i], label[j]))
                label = {k: a if v == b else v for k, v in label.items()}
    got = {r.doc_id: r.component_id for r in q.near_duplicate_components(spark, sf).collect()}
    assert got == label and len(set(label.values())) < len(label)


def test_near_duplicates_of_odd_rows(docs, none):
    got = collections.Counter((r.doc_id, r.component_id, r.kept) for r in near_duplicates(docs, 3, 0.85).collect())
    assert got[(3, 1, False)] == 2 and got[(2, 1, False)] == 1 and got[(8, 7, False)] == 1
    assert got[(None, None, False)] == 2 and got[(4, 4, True)] == got[(5, 5, True)] == 1
    kept = without_near_duplicates(docs, 3, 0.85)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id or 0 for r in kept.collect()) == [0, 0, 1, 4, 5, 6, 7, 9, 10, 11, 12]
    assert near_duplicates(none).count() == 0


def test_shards_are_even_and_maps_move_little(docs, none):
    got = sharded(docs, 3).collect()
    assert len(got) == 15
    for shard in range(3):
        assert sorted(r.slot for r in got if r.shard == shard) == list(range(sum(r.shard == shard for r in got)))
    sizes = {s: 100 + s % 7 for s in range(2000)}
    four = edited_map(sizes, 4)
    five = edited_map(sizes, 5, four)
    load = collections.Counter()
    for s, k in five.items():
        load[k] += sizes[s]
    assert max(load.values()) < 1.02 * min(load.values())
    assert all(five[s] in (four[s], 4) for s in sizes)
    assert sharded(none, 3).count() == 0


def test_sizes_and_checksums_of_sharded_rows(docs, rows):
    texts = [(k, (t or "").encode()) for k, t in rows]
    got = collections.Counter((r.doc_id, r.size, r.text_crc32) for r in sharded(docs, 3).collect())
    assert got == collections.Counter((k, len(t) + 8, zlib.crc32(t)) for k, t in texts)


def test_base_scores_match_a_count_of_all_words(docs, rows):
    """Every third document is held out; the end of a text counts as a token."""
    split = [(k, [*re.findall(rb"[^\x20\x09-\x0D]+", (t or "").encode().lower()), None]) for k, t in rows]
    held = lambda k: (k or 0) % 3 == 1
    count = collections.Counter(w for k, words in split if not held(k) for w in words)
    total = count.total()
    got = language_model_scores(docs, F.coalesce("doc_id", F.lit(0)) % 3 != 1).collect()
    want = [(k or 0, len(words), sum(w in count for w in words), total,
             sum(np.log10((count[w] + 1) / (total + len(count) + 1)) for w in words)) for k, words in split]
    have = [(r.doc_id or 0, r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in got]
    assert np.allclose(sorted(have), sorted(want))


def test_shared_starts_match_a_count_of_all_strings():
    rng = np.random.default_rng(1)
    for _ in range(100):
        depth = int(rng.integers(1, 8))
        texts = [bytes(rng.integers(97, 100, n).astype(np.uint8)) for n in rng.integers(0, 30, rng.integers(1, 9))]
        lengths = np.array([len(t) for t in texts])
        count = collections.Counter(t[i:i + depth] for t in texts for i in range(len(t) - depth + 1))
        want = [i + depth <= len(t) and count[t[i:i + depth]] > 1 for t in texts for i in range(len(t))]
        got = shared_starts(np.frombuffer(b"".join(texts), np.uint8), np.cumsum(lengths) - lengths, lengths, depth)
        assert got.tolist() == want


@pytest.mark.parametrize("depth", [9, 40, 300])
def test_long_shared_strings_are_found_whatever_their_depth(depth):
    rng = np.random.default_rng(depth)
    shared = bytes(rng.integers(97, 100, 350).astype(np.uint8))
    texts = [bytes(rng.integers(97, 100, n).astype(np.uint8)) + shared[k:] for n, k in ((30, 0), (7, 0), (64, 20), (0, 90))]
    lengths = np.array([len(t) for t in texts])
    count = collections.Counter(t[i:i + depth] for t in texts for i in range(len(t) - depth + 1))
    want = [i + depth <= len(t) and count[t[i:i + depth]] > 1 for t in texts for i in range(len(t))]
    got = shared_starts(np.frombuffer(b"".join(texts), np.uint8), np.cumsum(lengths) - lengths, lengths, depth)
    assert any(want) and got.tolist() == want


def test_tables_of_partly_shared_segments_go_once_their_pairs_are_known(spark):
    shared = _prose(70, 120)
    docs = spark.createDataFrame([(k, f"{_prose(71 + k, 60)} {shared}") for k in range(3)], "doc_id long, text string")
    written = lambda: {str(f) for name in ("shared", "contents", "blocks", "different", "windows")
                       for f in Path(checkpoint_root(spark), "adpulse", name).glob("*")}
    before = written()
    assert cut_repeats(docs).where("n_removed > 0").count() == 3
    assert written() == before


def test_encoders_go_with_their_broadcast_variable():
    class Variable:
        value = "words"

    class Encoder:
        def __init__(self, vocabulary):
            self.vocabulary = vocabulary

    shared = Variable()
    encoder = weakref.ref(kept_with(shared, Encoder))
    assert kept_with(shared, Encoder) is encoder() and encoder().vocabulary == "words"
    del shared
    assert encoder() is None


def _without_repeats(rows):
    """What is left of every text when all strings of 200 bytes are counted."""
    texts = [(t or "").encode() for _, t in rows]
    count = collections.Counter(t[i:i + 200] for t in texts for i in range(len(t) - 199))
    want = collections.Counter()
    for (doc_id, _), text in zip(rows, texts, strict=True):
        gone = np.zeros(len(text), bool)
        for i in range(len(text) - 199):
            if count[text[i:i + 200]] > 1:
                gone[i:i + 200] = True
        kept = bytes(np.frombuffer(text, np.uint8)[~gone])
        runs = int(np.count_nonzero(np.diff(gone.astype(int), prepend=0) == 1))
        want[(doc_id, len(text), int(gone.sum()), runs, hashlib.sha256(kept).hexdigest())] += 1
    return want


def _cut_rows(docs):
    got = cut_repeats(docs).select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")
    return collections.Counter(map(tuple, got.collect()))


def test_repeats_match_a_count_of_all_strings(docs, none, rows):
    assert _cut_rows(docs) == _without_repeats(rows)
    assert without_repeats(docs).columns == docs.columns
    assert without_repeats(none).count() == 0


@pytest.mark.parametrize("size", [190, 230])
def test_a_common_line_makes_no_large_group(spark, monkeypatch, size):
    """Made-up texts around one line; every third text shares what follows the line with another one."""
    line = _prose(60, 80)[:size]
    rows = [(k, f"{_prose(1000 + k, 30)}\n{line}\n{_prose(5000 + (k - k % 3 // 2), 30)}") for k in range(900)]
    largest, repartition = [], type(spark.range(0)).repartition

    def counted(df, *keys):
        largest.append(df.groupBy(*keys).count().agg(F.max("count")).first()[0] or 0)
        return repartition(df, *keys)

    docs = spark.createDataFrame(rows, "doc_id long, text string")
    monkeypatch.setattr(type(docs), "repartition", counted)
    assert _cut_rows(docs) == _without_repeats(rows)
    assert max(largest, default=0) <= 300


def test_repeats_inside_texts_that_repeat_themselves(spark):
    """Made-up texts of one short piece over and over, with a few letters changed."""
    rng = np.random.default_rng(5)
    pieces = [bytes(rng.integers(97, 123, n).astype(np.uint8)) for n in (1, 3, 17, 40, 90, 150)]
    rows = []
    for k in range(60):
        text = bytearray((pieces[k % 6] * 700)[:int(rng.integers(150, 700))])
        for place in rng.integers(0, len(text), k % 4):
            text[place] = 65 + k % 26
        rows.append((k, text.decode()))
    assert _cut_rows(spark.createDataFrame(rows, "doc_id long, text string")) == _without_repeats(rows)


def test_quality_on_held_out_documents(spark, sf, docs, none):
    labels = spark.read.parquet(f"{sf}/labels.parquet").where("quality is not null")
    scored = q.document_quality(spark, sf).where("held_out").join(labels, "doc_id")
    right = scored.agg(F.avg((F.col("predicted") == F.col("quality")).cast("int"))).first()[0]
    assert right > 0.95
    odd = quality_scores(docs, labels.select("doc_id", "quality"), F.lit(True))
    assert all(0 <= r.score <= 1 for r in odd.collect()) and odd.count() == 15
    assert quality_scores(none, labels.limit(0), F.lit(True)).count() == 0


def test_fingerprints_locate_edits(docs, none, rows):
    a = "\n".join(_prose(k, 30) for k in range(20))
    lines = a.split("\n")
    lines[7] = "another line"
    one, same, other = fingerprints(pa.array([a, a, "\n".join(lines)]))
    assert one == same and one[:32] != other[:32]
    assert changed_paragraphs(one, other) == [7] and 0.9 < likeness(one, other) < 1
    got = {r.doc_id: r for r in compared_with_edits(docs).collect()}
    text, after = _prose(3, 30_000), dict(rows)[9]
    cut = len(text) // 3
    assert got[10].edited_sha256 == hashlib.sha256((text[:len(text) - cut] + after[:cut]).encode()).hexdigest()
    assert compared_with_edits(docs).count() == 15 and compared_with_edits(none).count() == 0


@pytest.mark.parametrize(("before", "after", "places"), [
    ("x\nx\ny", "x\nz\ny", [1]), ("x\ny\n", "x\nz\ny\n", [1]), ("", "x", [0])])
def test_edits_among_repeated_lines_are_located(before, after, places):
    assert changed_paragraphs(*fingerprints(pa.array([before, after]))) == places


def test_edits_are_located_in_their_section():
    lines = [f"line {k % 7}\n" for k in range(200)] + [f"{_prose(k, 5)}\n" for k in range(200)]
    swapped = [*lines[:300], lines[301], lines[300], *lines[302:]]
    found = changed_paragraphs(*fingerprints(pa.array(["".join(lines), "".join(swapped)])))
    assert found and set(found) <= {300, 301, 302}


def test_benchmark_passages_are_found_whole(spark, docs, none):
    item = _prose(50, 25)
    bench = spark.createDataFrame([(1, item), (2, _prose(51, 30)), (3, None), (4, ""), (None, "x")],
                                  "item_id long, text string")
    leaked = docs.limit(1).withColumns({"doc_id": F.lit(99), "text": F.lit(f"{_prose(4, 50)} {item.upper()}!! end")})
    both = docs.union(leaked)
    assert [(r.doc_id, r.item_id, r.first_word) for r in benchmark_passages(both, bench).collect()] == [(99, 1, 50)]
    assert without_benchmark(both, bench).count() == 15
    assert benchmark_passages(none, bench).count() == 0 and benchmark_passages(both, bench.limit(0)).count() == 0


@pytest.mark.parametrize("per_pass", [2000, 2])
def test_edited_copies_of_items_with_several_ids_are_found(spark, monkeypatch, per_pass):
    monkeypatch.setattr("adpulse.llm.decontamination.ITEMS_PER_PASS", per_pass)
    words = _prose(70, 60).split()
    bench = spark.createDataFrame([(k, " ".join(words)) for k in range(5)], "item_id long, text string")
    words[30] = "changed"
    docs = spark.createDataFrame([(1, f"{_prose(71, 40)} {' '.join(words)} {_prose(72, 40)}")], "doc_id long, text string")
    found = benchmark_passages(docs, bench).collect()
    assert sorted((r.item_id, r.first_word, round(r.similarity, 3)) for r in found) == [(k, 40, 0.836) for k in range(5)]
    assert without_benchmark(docs, bench).count() == 0


def test_encoding_equals_the_library(docs, none, rows):
    vocabulary = _file("byte_bpe_50k.json").decode()
    library = Tokenizer.from_str(vocabulary)
    got = encoded(docs, vocabulary)
    assert collections.Counter((r.doc_id, tuple(r.token_ids), r.decoded) for r in got.collect()) == collections.Counter(
        (i, tuple(library.encode(t or "", add_special_tokens=False).ids), t or "") for i, t in rows)
    assert encoded(none, vocabulary).count() == 0


def test_token_counts_and_their_cache(docs, none, rows, tmp_path):
    model = _file("piece_bpe_32k.model")
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    rng = random.Random(1)
    texts = ["".join(rng.choice([" ", "  ", "a", "\n", "▁", "<s>", "é", " the", "ing"]) for _ in range(9))
             for _ in range(2000)]
    assert PieceCounter(model).counts(pa.array(texts)).tolist() == [len(library.encode(t)) for t in texts]
    want = collections.Counter((i, len(library.encode(t or ""))) for i, t in rows)
    for _ in range(2):
        got = token_counts(docs, model, str(tmp_path))
        assert collections.Counter((r.doc_id, r.n_tokens) for r in got.collect()) == want
    stored = docs.sparkSession.read.parquet(str(tmp_path))
    assert stored.count() == len({t or "" for _, t in rows})
    assert token_counts(none, model).count() == 0


def test_token_files_read_back(docs, none, rows, tmp_path):
    vocabulary = _file("byte_bpe_50k.json").decode()
    library = Tokenizer.from_str(vocabulary)
    got = read_tokens(write_tokens(docs, vocabulary, str(tmp_path / "a"))).orderBy("start").collect()
    ids = [(i, [*library.encode(t or "", add_special_tokens=False).ids, 0]) for i, t in rows]
    assert collections.Counter((r.doc_id, r.n_tokens, r.ids_crc32) for r in got) == collections.Counter(
        (i, len(x), zlib.crc32(np.array(x, "<u4").tobytes())) for i, x in ids)
    assert [r.start for r in got] == np.cumsum([0, *(r.n_tokens for r in got)])[:-1].tolist()
    assert [r.doc_id or 0 for r in got] == sorted(i or 0 for i, _ in rows)
    assert read_tokens(write_tokens(none, vocabulary, str(tmp_path / "b"))).count() == 0


def test_language_model_beats_its_base_on_held_out_texts(spark, sf, docs, none):
    got = q.document_log_probabilities(spark, sf).where("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert got[0] > got[1]
    odd = language_model_scores(docs, F.col("doc_id") != 1).collect()
    assert len(odd) == 15 and all(r.score < 0 and r.n_tokens >= 1 for r in odd)
    assert language_model_scores(none, F.lit(True)).count() == 0
    assert language_model_scores(docs, F.lit(False)).count() == 15


def test_pipeline_keeps_clean_documents(spark, sf):
    import corpus_pipeline

    got = corpus_pipeline.run(spark, sf)
    labels = spark.read.parquet(f"{sf}/labels.parquet")
    assert got.join(labels, "doc_id").where("quality = 0").count() <= 2
    assert got.count() > 700 and "ids_sha256" in got.columns
    assert os.path.basename(corpus_pipeline.__file__) == "corpus_pipeline.py"


def test_patterns_that_collide_modulo_powers_of_two_stay_apart(spark):
    a, b = "a", "b"
    for _ in range(11):
        a, b = a + b, b + a
    texts = spark.createDataFrame([(1, a), (2, b)], "doc_id long, text string")
    tokenizer = Tokenizer.from_str(_file("byte_bpe_50k.json").decode())
    got = {r.doc_id: r.token_ids for r in encoded(texts, _file("byte_bpe_50k.json").decode()).collect()}
    assert got == {i: tokenizer.encode(t, add_special_tokens=False).ids for i, t in ((1, a), (2, b))}
    assert {r.component_id for r in near_duplicates(texts).collect()} == {1, 2}
    assert len(set(fingerprints(pa.array([a, b])))) == 2
