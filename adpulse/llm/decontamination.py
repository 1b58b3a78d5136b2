"""Documents that contain benchmark passages.

Windows of a document as long as a benchmark item are compared with it by SimHash: a
64-bit fingerprint cut into four blocks. If two fingerprints differ in at most
``RADIUS`` bits, some block of theirs differs in at most a fourth of that, so a table
of such near blocks finds every one of them. An exact similarity of shingles decides. Only
windows that share a shingle with an item are fingerprinted: without one the similarity
is 0.

A shingle that several items share says less about each, so it weighs less. An edit
there would then cost more than it replaces; so similarity is also taken without
weights, and the larger of the two counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.textarrays import NOT_PLAIN, shingle_hashes, shingles_in_order, text_blocks, word_hashes

RADIUS = 19
BLOCKS, BLOCK_BITS = 4, 16
#: Benchmark items searched for in one pass over the documents.
ITEMS_PER_PASS = 2000
FOUND = "item_id long, first_word long, similarity double"


def _bits(hashes: np.ndarray) -> np.ndarray:
    """+1 or -1 for every bit of every hash."""
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).astype(np.int8) * 2 - 1


def _fingerprints(sums: np.ndarray) -> np.ndarray:
    return np.packbits(sums > 0, axis=1).view(np.uint64).reshape(-1)


class PassageIndex:
    """Benchmark items by shingle, and their fingerprints by near block."""

    def __init__(self, items: list[tuple[int, str]], shared: tuple[np.ndarray, np.ndarray], shingle: int,
                 threshold: float):
        self.threshold, self.shared, self.items = threshold, shared, []
        seen: dict[int, list[int]] = {}
        for item_id, text in items:
            for block in text_blocks(pa.array([text], pa.string())):
                words, _ = word_hashes(block.data, block.offsets, NOT_PLAIN)
                if not len(words):
                    continue
                size = min(shingle, len(words))
                found = shingles_in_order(words, size)
                for x in found.tolist():
                    seen.setdefault(x, []).append(len(self.items))
                self.items.append((item_id, size, len(found), found))
        self.sizes = sorted({size for _, size, _, _ in self.items})
        self.holders = {x: np.unique(i) for x, i in seen.items()}
        self.maybe = np.zeros(1 << 20, bool)
        self.maybe[(np.array(list(seen), np.uint64) >> np.uint64(44)).astype(np.int64)] = True

        sums = [(_bits(f) * self._weights(f)[:, None]).sum(0) for *_, f in self.items]
        plain = [_bits(f).sum(0, dtype=np.int64) for *_, f in self.items]
        weighted, plain = (_fingerprints(np.array(x).reshape(-1, 64)) for x in (sums, plain))
        differ = np.flatnonzero(weighted != plain)
        self.prints = np.concatenate([weighted, plain[differ]])
        self.owner = np.concatenate([np.arange(len(self.items)), differ])
        near = [sum(1 << b for b in c) for k in range(RADIUS // BLOCKS + 1) for c in combinations(range(BLOCK_BITS), k)]
        self.near = []
        for values in self.prints.view(np.uint16).reshape(-1, BLOCKS).T:
            places = (values[:, None] ^ np.array(near, np.uint16)).reshape(-1)
            order = np.argsort(places, kind="stable")
            self.near.append((np.searchsorted(places[order], np.arange((1 << BLOCK_BITS) + 1)),
                              order // len(near)))

    def _weights(self, hashes: np.ndarray) -> np.ndarray:
        """One by the number of items that hold a shingle; 1 if none does."""
        keys, holders = self.shared
        if not len(keys):
            return np.ones(len(hashes))
        at = np.minimum(np.searchsorted(keys, hashes), len(keys) - 1)
        return np.where(keys[at] == hashes, 1 / holders[at], 1.0)

    def _similarity(self, a: np.ndarray, b: np.ndarray) -> float:
        keys, place = np.unique(np.concatenate([a, b]), return_inverse=True)
        x, y = (np.bincount(p, minlength=len(keys)) for p in (place[:len(a)], place[len(a):]))
        both, either, weight = np.minimum(x, y), np.maximum(x, y), self._weights(keys)
        return float(max(both.sum() / either.sum(), (weight * both).sum() / (weight * either).sum()))

    def passages(self, words: np.ndarray) -> dict[int, tuple[int, float]]:
        """First word and similarity of the best window for every item found in a text."""
        best: dict[int, tuple[int, float]] = {}
        for size in self.sizes:
            shingles = shingles_in_order(words, size)
            hits = np.flatnonzero(self.maybe[(shingles >> np.uint64(44)).astype(np.int64)])
            starts: dict[int, set[int]] = {}
            for at in hits.tolist():
                for k in self.holders.get(int(shingles[at]), ()):
                    if self.items[k][1] == size:
                        length = self.items[k][2]
                        starts.setdefault(length, set()).update(range(max(0, at - length + 1), at + 1))
            for length, places in starts.items():
                first = np.array(sorted(places))
                last = np.minimum(first + length, len(shingles))
                low = first[0]
                bits, weights = _bits(shingles[low:last[-1]]), self._weights(shingles[low:last[-1]])
                near = set()
                for values in (bits, bits * weights[:, None]) if (weights < 1).any() else (bits,):
                    sums = np.zeros((last[-1] - low + 1, 64))
                    np.cumsum(values, axis=0, out=sums[1:])
                    near |= self._near(_fingerprints(sums[last - low] - sums[first - low]), length, size)
                for window, k in sorted(near):
                    found = self._similarity(self.items[k][3], shingles[first[window]:last[window]])
                    item = self.items[k][0]
                    if found >= self.threshold and found > best.get(item, (0, 0.0))[1]:
                        best[item] = int(first[window]), found
        return best

    def _near(self, prints: np.ndarray, length: int, size: int) -> set[tuple[int, int]]:
        """Windows and items of one length whose fingerprints are within the radius."""
        pairs = set()
        for block, (starts, items) in zip(prints.view(np.uint16).reshape(-1, BLOCKS).T, self.near, strict=True):
            for window, value in enumerate(block.tolist()):
                for entry in items[starts[value]:starts[value + 1]].tolist():
                    k = int(self.owner[entry])
                    if self.items[k][1:3] == (size, length) and \
                            int(prints[window] ^ self.prints[entry]).bit_count() <= RADIUS:
                        pairs.add((window, k))
        return pairs


def _shared_shingles(items: DataFrame, shingle: int) -> tuple[np.ndarray, np.ndarray]:
    """Sorted shingles that several items hold, and how many do."""
    def run(batches):
        for batch in batches:
            for words in _texts(batch):
                yield pa.RecordBatch.from_arrays([pa.array(shingle_hashes(words, shingle).view(np.int64))], ["shingle"])

    found = items.select("text").mapInArrow(run, "shingle long").groupBy("shingle").count().where("count > 1").toArrow()
    keys, holders = (found.column(c).to_numpy() for c in ("shingle", "count"))
    keys = keys.astype(np.int64).view(np.uint64)
    order = np.argsort(keys)
    return keys[order], holders[order]


def _indexes(benchmark: DataFrame, shingle: int, threshold: float) -> Iterator[PassageIndex]:
    """Indexes of a bounded number of items each; equal rows count once."""
    rows = benchmark.where("item_id is not null and text is not null") \
        .select(F.col("item_id").cast("long"), "text").distinct()
    portions = max(1, -(-rows.count() // ITEMS_PER_PASS))
    shared = _shared_shingles(rows, shingle)
    for k in range(portions):
        items = rows.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(portions)) == k).collect()
        yield PassageIndex([tuple(r) for r in items], shared, shingle, threshold)


def _texts(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for block in text_blocks(batch.column("text")):
        words, ranges = word_hashes(block.data, block.offsets, NOT_PLAIN)
        for i in range(len(ranges) - 1):
            yield words[ranges[i]:ranges[i + 1]]


def benchmark_passages(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """Benchmark items (item_id, text) found in ``docs`` (doc_id, text).

    Words are lower-cased runs of letters and digits. Returns doc_id, item_id,
    first_word (place of the most similar window) and similarity, at least
    ``threshold``. Null and empty texts contain nothing; items without id or words are
    not searched for. Rows with one id are searched one by one.
    """
    spark, found = docs.sparkSession, None
    for items in _indexes(benchmark, shingle, threshold):
        index = spark.sparkContext.broadcast(items)

        def run(batches, index=index):
            for batch in batches:
                rows = [(i, item, at, x) for i, words in enumerate(_texts(batch))
                        for item, (at, x) in index.value.passages(words).items()]
                places, *columns = zip(*rows, strict=True) if rows else ((), (), (), ())
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").take(pa.array(places, pa.int64())), pa.array(columns[0], pa.int64()),
                     pa.array(columns[1], pa.int64()), pa.array(columns[2], pa.float64())],
                    ["doc_id", "item_id", "first_word", "similarity"])

        part = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, {FOUND}")
        found = part if found is None else found.union(part)
    return found


def without_benchmark(docs: DataFrame, benchmark: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` without the rows that contain a benchmark item; columns stay as they are."""
    for items in _indexes(benchmark, shingle, threshold):
        index = docs.sparkSession.sparkContext.broadcast(items)

        def run(batches, index=index):
            for batch in batches:
                yield batch.filter(pa.array([not index.value.passages(w) for w in _texts(batch)], pa.bool_()))

        docs = docs.mapInArrow(run, docs.schema)
    return docs
