"""Near-duplicate documents by banded MinHash with odd-sketch verification.

Each distinct shingle set gets MinHash samples. Groups of samples (bands) find
candidate pairs; all samples are also folded into a 256-bit odd sketch, in which
every sample flips one bit. Two sets with ``d`` differing samples differ in at
most ``2 d`` sketch bits, so the population count of the XOR rules out pairs that
are clearly below the threshold. What passes is confirmed on the full sets.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.batches import key_ranges, whole_keys
from adpulse.llm.components import connected_components
from adpulse.llm.textarrays import mix, shingle_hashes, text_blocks, word_hashes
from adpulse.session import staged

SKETCH_WORDS = 4
SKETCH_BITS = 64 * SKETCH_WORDS
#: Rows of a bucket compared at once when it still holds several components.
CELL_ROWS = 2048


def band_shape(threshold: float, samples: int = 128, miss: float = 1e-6) -> tuple[int, int]:
    """Bands and samples per band: the widest bands that miss a pair at the threshold at most so often."""
    for rows in range(16, 1, -1):
        if (1 - threshold ** rows) ** (samples // rows) <= miss:
            return samples // rows, rows
    return samples, 1


def sketch_limit(threshold: float, samples: int, miss: float = 1e-7) -> int:
    """Most sketch bits in which a pair at the threshold differs, but for the odds ``miss``."""
    tail, most = 0.0, samples
    while most and tail <= miss:
        tail += math.comb(samples, most) * (1 - threshold) ** most * threshold ** (samples - most)
        most -= 1
    return 2 * (most + 1)


def _shingle_sets(batch: pa.RecordBatch, size: int) -> Iterator[np.ndarray]:
    for block in text_blocks(batch.column("text")):
        words, ranges = word_hashes(block.data, block.offsets)
        for i in range(len(ranges) - 1):
            yield shingle_hashes(words[ranges[i]:ranges[i + 1]], size)


def _min_samples(shingles: np.ndarray, factors: np.ndarray, shifts: np.ndarray) -> np.ndarray:
    short = (shingles >> np.uint64(32)).astype(np.uint32)
    least = np.full(len(factors), 2**32 - 1, np.uint32)
    for at in range(0, len(short), 4096):
        part = short[at:at + 4096]
        np.minimum(least, (factors[:, None] * part + shifts[:, None]).min(1), out=least)
    return least


def sketches(docs: DataFrame, shingle: int, threshold: float) -> DataFrame:
    """Per row: set size, a digest of the set, band keys and the odd sketch (null without words)."""
    bands, rows = band_shape(threshold)
    samples = bands * rows
    rng = np.random.default_rng(7)
    factors = rng.integers(0, 2**31, samples, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
    shifts = rng.integers(0, 2**32, samples, dtype=np.uint32)
    places = np.arange(samples, dtype=np.uint64) << np.uint64(32)
    names = np.arange(1, bands + 1, dtype=np.uint64)

    def run(batches):
        for batch in batches:
            sizes, digests, keys, odd = [], [], [], []
            for found in _shingle_sets(batch, shingle):
                sizes.append(len(found))
                if not len(found):
                    digests.append(None), keys.append(None), odd.append(None)
                    continue
                digests.append(hashlib.blake2b(found.tobytes(), digest_size=16).digest())
                least = _min_samples(found, factors, shifts)
                key = names.copy()
                for part in least.reshape(bands, rows).T:
                    key = mix(key) + part
                keys.append(mix(key).view(np.int64))
                bits = mix(places + least) >> np.uint64(56)
                flips = np.bincount(bits.astype(np.int64), minlength=SKETCH_BITS) & 1
                odd.append(np.packbits(flips.astype(np.uint8)).view(np.int64))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array(sizes, pa.int64()), pa.array(digests, pa.binary()),
                 pa.array(keys, pa.list_(pa.int64())), pa.array(odd, pa.list_(pa.int64()))],
                ["doc_id", "n_shingles", "set_id", "bands", "odd"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        run, "doc_id long, n_shingles long, set_id binary, bands array<long>, odd array<long>")


def _differing_bits(left: str, right: str):
    return sum((F.bit_count(F.col(left)[k].bitwiseXOR(F.col(right)[k])) for k in range(SKETCH_WORDS)),
               F.lit(0))


def _alike(x: np.ndarray, y: np.ndarray, percent: int) -> bool:
    """Whether two sets have at least this Jaccard similarity."""
    if 100 * min(len(x), len(y)) < percent * max(len(x), len(y)):
        return False
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 100 * common >= percent * (len(x) + len(y) - common)


def _confirmed(pairs: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose full sets reach the threshold."""
    percent = round(threshold * 100)

    def run(batches):
        for batch in batches:
            keep = np.zeros(batch.num_rows, bool)
            for i, (a, b) in enumerate(zip(batch.column("set_a"), batch.column("set_b"), strict=True)):
                keep[i] = _alike(np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64),
                                 percent)
            yield batch.select(["a", "b"]).filter(pa.array(keep))

    side = lambda s: sets.select(F.col("node").alias(s), F.col("shingles").alias(f"set_{s}"))
    return pairs.join(side("a"), "a").join(side("b"), "b").mapInArrow(run, "a long, b long")


def _linked(links: dict[int, int], node: int) -> int:
    while links.get(node, node) != node:
        links[node] = node = links.get(links[node], links[node])
    return node


def _open_links(members: DataFrame, labels: DataFrame, nodes: DataFrame, sets: DataFrame, limit: int,
                threshold: float) -> DataFrame:
    """Links across components in buckets that still hold several, compared in square cells.

    A cell has the full sets of its rows and confirms pairs itself, the most similar
    first. It skips pairs that its links already join, and pairs that share an earlier
    band, which another cell compares. So it returns fewer links than it has rows.
    """
    named = members.join(labels, "node", "left").withColumn("component", F.coalesce("component", "node"))
    split = named.groupBy("band").agg(F.count("*").alias("n"), F.min("component").alias("low"),
                                      F.max("component").alias("high")).where("low < high")
    parts = F.ceil(F.col("n") / CELL_ROWS).cast("int")
    cells = named.join(split.select("band", parts.alias("parts")), "band") \
        .withColumn("part", F.pmod(F.xxhash64("node"), "parts").cast("int")) \
        .withColumn("with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))) \
        .withColumn("cell", F.xxhash64("band", F.least("part", "with"), F.greatest("part", "with"))) \
        .join(nodes.select("node", "bands"), "node").join(sets, "node") \
        .select("cell", "part", F.greatest("part", "with").alias("far"), "node", "component", "odd", "bands",
                (F.array_position("bands", F.col("band")) - 1).alias("at"), "shingles") \
        .repartition("cell").sortWithinPartitions("cell", "part")
    percent = round(threshold * 100)

    def run(batches):
        for table in whole_keys(batches, "cell"):
            cell, part, far, node, component, at = (
                table.column(c).to_numpy() for c in ("cell", "part", "far", "node", "component", "at"))
            odd, bands = (table.column(c).combine_chunks().flatten().to_numpy().reshape(len(cell), -1)
                          for c in ("odd", "bands"))
            full = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
            ranges = key_ranges(cell)
            found = []
            for lo, hi in zip(ranges[:-1], ranges[1:], strict=True):
                mid = lo + int(np.searchsorted(part[lo:hi], far[lo], "left"))
                left, right = (slice(lo, hi), slice(lo, hi)) if mid == lo else (slice(lo, mid), slice(mid, hi))
                bits = sum(np.bitwise_count(odd[left, None, k] ^ odd[None, right, k]).astype(np.int16)
                           for k in range(SKETCH_WORDS))
                close = (bits <= limit) & (component[left, None] != component[None, right])
                x, y = np.nonzero(np.triu(close) if mid == lo else close)
                order = np.argsort(bits[x, y], kind="stable")
                x, y = x[order] + left.start, y[order] + right.start
                new = ~(bands[x, :at[lo]] == bands[y, :at[lo]]).any(1)
                joined: dict[int, int] = {}
                for i, j in zip(x[new].tolist(), y[new].tolist(), strict=True):
                    a, b = _linked(joined, int(component[i])), _linked(joined, int(component[j]))
                    if a != b and _alike(full[i], full[j], percent):
                        joined[max(a, b)] = min(a, b)
                        found.append((int(node[i]), int(node[j])))
            a, b = np.array(found, np.int64).reshape(-1, 2).T
            yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])

    return cells.mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """Component of near copies for every row of ``docs`` (doc_id, text).

    Documents are linked when the Jaccard similarity of their distinct word
    shingles is at least ``threshold`` (taken to whole percents). Returns doc_id,
    n_shingles, component_id (smallest id reachable, the document itself included)
    and kept (doc_id = component_id).

    Texts that are null or have no words have an empty set and no links. Rows with
    one id are one document and share its component. Rows without an id are not
    linked: component_id is null and kept is false. Other columns are ignored.

    Equal sets collapse first, so a large group of copies goes on as one node. In a
    bucket every node is first paired with the smallest one only; pairs between the
    others are compared only where the bucket then still spans several components.
    """
    bands, rows = band_shape(threshold)
    limit = sketch_limit(threshold, bands * rows)
    rows_ = staged(sketches(docs, shingle, threshold), "sketches")
    groups = rows_.where("set_id is not null and doc_id is not null").groupBy("set_id").agg(
        F.min("doc_id").alias("node"), F.first(F.struct("bands", "odd")).alias("s"))
    nodes = staged(groups.select("set_id", "node", "s.bands", "s.odd"), "nodes")

    spread = nodes.select("node", "odd", F.explode("bands").alias("band"))
    leaders = spread.groupBy("band").agg(F.min(F.struct("node", "odd")).alias("lead"), F.count("*").alias("n"))
    members = staged(spread.join(leaders.where("n > 1").select(
        "band", F.col("lead.node").alias("lead"), F.col("lead.odd").alias("lead_odd")), "band"), "members")

    active = members.select("node").distinct()
    sets = staged(_full_sets(docs, active, shingle), "sets")

    pairs = members.where(F.col("node") > F.col("lead")).where(_differing_bits("odd", "lead_odd") <= limit) \
        .select(F.col("node").alias("a"), F.col("lead").alias("b"))
    nearest = pairs.groupBy("a").agg(F.min("b").alias("b"))
    links = staged(_confirmed(nearest, sets, threshold), "confirmed")
    labels = connected_components(links)
    for others in (lambda: _confirmed(_across(pairs.distinct(), labels), sets, threshold),
                   lambda: _open_links(members.select("band", "node", "odd"), labels, nodes, sets, limit, threshold)):
        more = staged(others(), "confirmed")
        if not more.isEmpty():
            links = links.union(more)
            labels = connected_components(links)

    # Rows of one id may hold several texts: link the sets they belong to.
    member_of = rows_.where("set_id is not null and doc_id is not null") \
        .join(nodes.select("set_id", "node"), "set_id").select("doc_id", "n_shingles", "node")
    shared = member_of.groupBy("doc_id").agg(F.min("node").alias("b"), F.max("node").alias("a")).where("a != b")
    if not shared.isEmpty():
        labels = connected_components(links.union(
            member_of.join(shared.select("doc_id", "b"), "doc_id").select(F.col("node").alias("a"), "b")))
    placed = member_of.join(labels, "node", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "node").alias("component_id"))
    alone = rows_.where("set_id is null or doc_id is null").select(
        "doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return placed.union(alone).withColumn(
        "kept", F.coalesce(F.col("doc_id") == F.col("component_id"), F.lit(False)))


def _across(pairs: DataFrame, labels: DataFrame) -> DataFrame:
    """Pairs whose ends are not yet in one component."""
    named = lambda side: labels.select(F.col("node").alias(side), F.col("component").alias(f"of_{side}"))
    return pairs.join(named("a"), "a", "left").join(named("b"), "b", "left") \
        .where(F.coalesce("of_a", "a") != F.coalesce("of_b", "b")).select("a", "b")


def _full_sets(docs: DataFrame, active: DataFrame, shingle: int) -> DataFrame:
    """Full shingle sets of the active nodes."""
    def run(batches):
        for batch in batches:
            sets = [x.tobytes() for x in _shingle_sets(batch, shingle)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(sets, pa.binary())],
                                             ["node", "shingles"])

    texts = docs.select(F.col("doc_id").cast("long"), "text")
    return texts.join(active, texts.doc_id == active.node, "left_semi") \
        .mapInArrow(run, "node long, shingles binary")


def without_near_duplicates(docs: DataFrame, shingle: int = 5, threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of each group of near copies; columns stay as they are.

    The row with the smallest id stays. Of rows that share an id one stays. Rows
    without an id, which cannot be told apart, all stay.
    """
    found = staged(near_duplicates(docs, shingle, threshold).where("doc_id is not null"), "components")
    ids = found.groupBy("doc_id").agg(F.min("component_id").alias("component_id"), F.count("*").alias("n"))
    kept = ids.where("doc_id = component_id")
    once = docs.join(kept.where("n = 1").select("doc_id"), "doc_id", "left_semi")
    again = docs.join(kept.where("n > 1").select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return once.union(again).union(docs.where("doc_id is null")).select(docs.columns)
