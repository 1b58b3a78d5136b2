"""Log-probabilities of texts under a bigram model with deleted interpolation.

The model mixes maximum-likelihood bigram, unigram and uniform estimates. Contexts
of similar frequency share mixture weights, which expectation-maximisation learns
from every training token, each held out of its own counts.

Counts are exchanged in packed form. Documents form blocks; a block sends its
distinct n-gram keys, cut by hash range, and gets back one total per key in the
same order. Frequent n-grams are thus summed before the shuffle, and a block
needs memory for its own n-grams only.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.batches import key_ranges, whole_keys
from adpulse.llm.textarrays import mix, text_blocks, word_hashes
from adpulse.session import staged

BLOCK_BYTES = 6 << 20
#: Text bytes whose n-grams one hash range receives, about.
RANGE_BYTES = 8 << 20
#: Token after each text; it is also the context of the next text's first word.
END = np.uint64(0x5851F42D4C957F2D)
PACKED = "block long, part long, payload binary"
#: Probabilities per octave in the table that the weights are learned from.
STEPS = 8


def _pack(*arrays: np.ndarray) -> bytes:
    """Arrays as compressed byte planes, which keeps mostly small numbers short."""
    out = [np.int64(len(arrays)).tobytes()]
    for x in arrays:
        planes = np.ascontiguousarray(x.view(np.uint8).reshape(len(x), x.itemsize).T).tobytes()
        done = pa.compress(planes, codec="zstd", asbytes=True)
        out += [x.dtype.str.ljust(8).encode(), np.array([len(x), len(done)], np.int64).tobytes(), done]
    return b"".join(out)


def _unpack(data: bytes) -> list[np.ndarray]:
    arrays, at = [], 8
    for _ in range(int(np.frombuffer(data, np.int64, 1)[0])):
        kind = np.dtype(data[at:at + 8].decode().strip())
        n, size = np.frombuffer(data, np.int64, 2, at + 8).tolist()
        planes = pa.decompress(data[at + 24:at + 24 + size], n * kind.itemsize, codec="zstd", asbytes=True)
        whole = np.ascontiguousarray(np.frombuffer(planes, np.uint8).reshape(kind.itemsize, n).T)
        arrays.append(whole.reshape(-1).view(kind))
        at += 24 + size
    return arrays


def _packed_rows(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    block, part, payload = zip(*rows, strict=True)
    return pa.RecordBatch.from_arrays(
        [pa.array(block, pa.int64()), pa.array(part, pa.int64()), pa.array(payload, pa.binary())],
        ["block", "part", "payload"])


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Word hashes with an end token after each text, and the number of tokens of each text."""
    tokens, counts = [], []
    for block in text_blocks(texts):
        words, ranges = word_hashes(block.data, block.offsets)
        tokens.append(np.insert(words | np.uint64(1), ranges[1:], END))
        counts.append(np.diff(ranges) + 1)
    return np.concatenate(tokens), np.concatenate(counts)


def _starts(counts: np.ndarray) -> np.ndarray:
    return np.cumsum(counts, dtype=np.int64) - counts


def _bigrams(types: np.ndarray, places: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Place of each token's context among ``types``, and its bigram's key (even; words are odd)."""
    before = np.empty_like(places)
    before[1:] = places[:-1]
    before[_starts(counts)] = np.flatnonzero(types == END)[0]
    return before, mix(mix(types)[before] + types[places]) & ~np.uint64(1)


def _count_blocks(parts: int):
    """Per block of documents: one row that holds them, and its training n-gram counts by hash range.

    The documents' row has a negative part, so the rows of all blocks spread evenly.
    """
    width = np.uint64(2**64 // parts + 1)

    def run(batches: Iterator[pa.RecordBatch]):
        block = TaskContext.get().partitionId() << 32
        for batch in batches:
            for piece in text_blocks(batch.column("text"), BLOCK_BYTES):
                rows = batch.slice(piece.first, len(piece.offsets) - 1)
                tokens, counts = _tokens(rows.column("text"))
                types, places = np.unique(tokens, return_inverse=True)
                # Frequent words first: their places are small numbers.
                order = np.argsort(-np.bincount(places), kind="stable")
                rank = np.empty(len(types), np.uint32)
                rank[order] = np.arange(len(types), dtype=np.uint32)
                types, places = types[order], rank[places]
                _, pairs = _bigrams(types, places, counts)
                trained = rows.column("trained").to_numpy(zero_copy_only=False)
                ids = rows.column("doc_id")
                out = [(block, -1 - block, _pack(
                    ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False).astype(np.uint8),
                    trained.astype(np.uint8), counts.astype(np.uint32), types, places))]
                learned = np.repeat(trained, counts)
                keys, inverse = np.unique(np.concatenate([tokens, pairs]), return_inverse=True)
                n = np.bincount(inverse[np.tile(learned, 2)], minlength=len(keys)).astype(np.uint32)
                cuts = np.searchsorted(keys, np.arange(1, parts, dtype=np.uint64) * width)
                for part, (k, c) in enumerate(zip(np.split(keys, cuts), np.split(n, cuts), strict=True)):
                    if len(k):
                        out.append((block, part, _pack(np.diff(k, prepend=np.uint64(0)), c)))
                yield _packed_rows(out)
                block += 1
    return run


def _add_counts(batches: Iterator[pa.RecordBatch]):
    """Per hash range: the corpus count of every key, returned to each block in the block's key order.

    A row of block -1 holds the number of training tokens and of distinct training
    words. Rows of documents pass.
    """
    for table in whole_keys(batches, "part"):
        part = table.column("part").to_numpy()
        yield from table.filter(pa.array(part < 0)).to_batches()
        ranges = key_ranges(part)
        for lo, hi in zip(ranges[:-1], ranges[1:], strict=True):
            if part[lo] < 0:
                continue
            rows = table.slice(lo, hi - lo)
            sent = [_unpack(x.as_py()) for x in rows.column("payload")]
            keys, places = np.unique(np.concatenate([np.cumsum(k) for k, _ in sent]), return_inverse=True)
            total = np.bincount(places, np.concatenate([n for _, n in sent]), len(keys)).astype(np.int64)
            words = (keys & np.uint64(1)).astype(bool) & (total > 0)
            back = np.split(total[places], np.cumsum([len(k) for k, _ in sent])[:-1])
            yield _packed_rows([
                (-1, int(part[lo]), _pack(np.array([total[words].sum(), words.sum()], np.int64))),
                *((b, int(part[lo]), _pack(x)) for b, x in zip(rows.column("block").to_pylist(), back, strict=True))])


def _join_counts(batches: Iterator[pa.RecordBatch]):
    """Per block: its documents with the corpus counts of their words and bigrams."""
    for table in whole_keys(batches, "block", rows=1):
        ranges = key_ranges(table.column("block").to_numpy())
        for lo, hi in zip(ranges[:-1], ranges[1:], strict=True):
            documents, *back = (_unpack(x.as_py()) for x in table.column("payload")[lo:hi])
            ids, no_id, trained, counts, types, places = documents
            _, pairs = _bigrams(types, places, counts)
            _, at = np.unique(np.concatenate([types[places], pairs]), return_inverse=True)
            total = np.concatenate([x for x, in back])[at]
            of_type = np.zeros(len(types), np.int64)
            of_type[places] = total[:len(places)]
            yield _packed_rows([(table.column("block")[lo].as_py(), 0, _pack(
                ids, no_id, trained, counts, np.flatnonzero(types == END), of_type, places, total[len(places):]))])


def _token_counts(payload: bytes):
    """Documents of a block, and per token the counts of its context, its bigram and itself."""
    ids, no_id, trained, counts, end, of_type, places, pairs = _unpack(payload)
    before = np.empty_like(places)
    before[1:] = places[:-1]
    before[_starts(counts)] = end[0]
    return ids, no_id, trained, counts, of_type[before], pairs, of_type[places]


def _bucket(context: np.ndarray) -> np.ndarray:
    """0 for a context never seen, else one more than the octave of its count."""
    return np.frexp(context.astype(float))[1]


def _held_out_counts(total: int):
    """Training tokens by context bucket and by the probabilities that the other tokens give them."""
    def level(p):
        with np.errstate(divide="ignore"):
            return np.where(p > 0, np.round(STEPS * np.log2(np.where(p > 0, p, 1))), 1).astype(np.int64)

    def run(batches):
        for batch in batches:
            for payload in batch.column("payload"):
                _, _, trained, counts, context, pair, word = _token_counts(payload.as_py())
                use = np.repeat(trained.astype(bool), counts)
                context, pair, word = context[use] - 1, pair[use] - 1, word[use] - 1
                cells = np.stack([_bucket(context), level(pair / np.maximum(context, 1)),
                                  level(word / max(total - 1, 1))])
                code = (cells[0] << 40) + ((cells[1] + 4096) << 20) + cells[2] + 4096
                code, n = np.unique(code, return_counts=True)
                yield pa.RecordBatch.from_arrays([pa.array(code), pa.array(n)], ["code", "n"])
    return run


def mixture_weights(held_out: DataFrame, uniform: float, rounds: int = 60) -> np.ndarray:
    """Weights of the bigram, word and uniform estimates per context bucket, by expectation-maximisation.

    ``held_out`` has a row per (bucket, bigram level, word level), a number bounded by
    the levels, not by the corpus. One token is added to each estimate, so no weight is 0.
    """
    rows = held_out.groupBy("code").agg(F.sum("n").alias("n")).toPandas()
    code, n = rows["code"].to_numpy(np.int64), rows["n"].to_numpy(float)
    levels = np.stack([((code >> 20) & 0xFFFFF) - 4096, (code & 0xFFFFF) - 4096])
    p = np.vstack([np.where(levels > 0, 0, 2.0 ** (levels / STEPS)), np.full(len(code), uniform)])
    bucket, weights = code >> 40, np.full((65, 3), 1 / 3)
    for _ in range(rounds):
        share = weights[bucket].T * p
        share *= n / share.sum(0)
        weights = 1.0 + np.stack([np.bincount(bucket, x, 65) for x in share], axis=1)
        weights /= weights.sum(1, keepdims=True)
    for k in range(1, 65):
        if not (bucket == k).any():
            weights[k] = weights[k - 1]
    return weights


def _scores(weights: np.ndarray, total: int, types: int):
    def run(batches):
        for batch in batches:
            for payload in batch.column("payload"):
                ids, no_id, trained, counts, context, pair, word = _token_counts(payload.as_py())
                w = weights[_bucket(context)]
                p = w[:, 0] * pair / np.maximum(context, 1) + w[:, 1] * word / max(total, 1) + w[:, 2] / (types + 1)
                starts = _starts(counts)
                of = lambda x, starts=starts: pa.array(np.add.reduceat(x, starts))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(ids, mask=no_id.astype(bool)), pa.array(trained == 0), pa.array(counts.astype(np.int64)),
                     of((word > 0).astype(np.int64)), pa.array(np.full(len(ids), total)),
                     of(np.log10((word + 1) / (total + types + 1))), of(np.log10(p))],
                    ["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"])
    return run


def language_model_scores(docs: DataFrame, trained: Column) -> DataFrame:
    """Log10 probability of every whole text of ``docs`` (doc_id, text).

    The model learns from the rows for which ``trained`` holds. Words are lower-cased
    (A-Z) and split at white space; each text ends with an end token. Returns doc_id,
    held_out (not ``trained``), n_tokens, n_known (tokens seen in training),
    train_tokens, base_score (add-one unigram model) and score.

    Null and empty texts consist of the end token. Rows that share an id are scored
    one by one, rows without an id too. Where no row trains, all words are equally likely.
    """
    rows = docs.select(F.col("doc_id").cast("long"), "text", F.coalesce(trained, F.lit(False)).alias("trained"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = max(16, -(-size // RANGE_BYTES))
    counted = staged(rows.mapInArrow(_count_blocks(parts), PACKED).repartition("part").sortWithinPartitions("part")
                     .mapInArrow(_add_counts, PACKED), "counts")
    totals = [_unpack(bytes(r.payload))[0] for r in counted.where("block = -1").select("payload").collect()]
    total, types = (int(x) for x in np.sum(totals, axis=0)) if totals else (0, 0)
    joined = staged(counted.where("block >= 0").repartition("block").sortWithinPartitions("block", "part")
                    .mapInArrow(_join_counts, PACKED), "counted")
    weights = mixture_weights(joined.mapInArrow(_held_out_counts(total), "code long, n long"), 1 / (types + 1))
    return joined.mapInArrow(
        _scores(weights, total, types), "doc_id long, held_out boolean, n_tokens long, n_known long, "
        "train_tokens long, base_score double, score double")
