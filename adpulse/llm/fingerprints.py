"""Document fingerprints: a Merkle tree over phrases, paragraphs and sections.

Paragraphs are lines. A few words of a paragraph make a phrase, a few paragraphs a
section; where one ends depends on the text there, so an edit changes only the
branches that hold it. Equal roots mean equal texts; branches that differ show where
two texts do.

A fingerprint is a string of four parts joined by slashes: the root, then the
shortened digests of all sections, paragraphs and phrases in text order.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from difflib import SequenceMatcher

import numpy as np
import pyarrow as pa
from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.textarrays import mix, span_hashes, text_blocks, word_spans

PHRASE_WORDS = 3
SECTION_PARAGRAPHS = 8
PARAGRAPH_DIGITS, PHRASE_DIGITS = 8, 6
BUCKET_BYTES = 16 << 20


def _joined(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Hash of each run of hashes, from ``starts`` on; order counts."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    place = np.arange(len(hashes)) - np.repeat(starts, np.diff(np.append(starts, len(hashes))))
    return mix(np.add.reduceat(mix(hashes + mix(place.astype(np.uint64) + np.uint64(1))), starts))


def _digits(hashes: np.ndarray, digits: int) -> str:
    size = digits // 2
    return np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8)[:, -size:]).tobytes().hex()


def fingerprints(texts: pa.Array) -> list[str]:
    """Fingerprint of every text."""
    found = []
    for block in text_blocks(texts):
        data, offsets = block.data, block.offsets
        heads = offsets[:-1][np.diff(offsets) > 0]
        starts, ends, _ = word_spans(data, offsets)
        closing = span_hashes(data, starts, ends) >> np.uint64(32)
        lines = np.flatnonzero(data == 0x0A) + 1
        # The next word starts a new phrase, a new line a new paragraph.
        after = np.flatnonzero(closing % np.uint64(PHRASE_WORDS) == 0) + 1
        inner = np.zeros(len(data) + 1, bool)
        inner[starts[after[after < len(starts)]]] = True
        inner[lines] = True
        inner[heads] = True
        inner[-1] = False
        phrases = np.flatnonzero(inner)
        leaves = span_hashes(data, phrases, np.append(phrases[1:], len(data)))
        new_line = np.zeros(len(data) + 1, bool)
        new_line[lines] = new_line[heads] = True
        first = np.flatnonzero(new_line[phrases])
        paragraphs = _joined(leaves, first)
        at = phrases[first]
        opens = np.isin(at, heads, assume_unique=True)
        opens[1:] |= paragraphs[:-1] >> np.uint64(32) & np.uint64(SECTION_PARAGRAPHS - 1) == 0
        top = np.flatnonzero(opens)
        sections = _joined(paragraphs, top)
        cuts = [np.searchsorted(x, offsets).tolist() for x in (at[top], at, phrases)]
        for i in range(len(offsets) - 1):
            s, p, w = (slice(c[i], c[i + 1]) for c in cuts)
            # The text itself goes in too, so that equal roots prove equal texts.
            root = hashlib.blake2b(sections[s].tobytes() + data[offsets[i]:offsets[i + 1]].tobytes(), digest_size=16).hexdigest()
            found.append("/".join((root, _digits(sections[s], PARAGRAPH_DIGITS),
                                   _digits(paragraphs[p], PARAGRAPH_DIGITS), _digits(leaves[w], PHRASE_DIGITS))))
    return found


def likeness(a: str, b: str) -> float:
    """Share of distinct phrases that two fingerprints have in common, from 0 to 1 (equal roots)."""
    if a[:32] == b[:32]:
        return 1.0
    x, y = (_phrases(f) for f in (a, b))
    common = len(np.intersect1d(x, y, assume_unique=True))
    return 2 * common / (len(x) + len(y))


def _phrases(fingerprint: str) -> np.ndarray:
    raw = np.frombuffer(bytes.fromhex(fingerprint[fingerprint.rindex("/") + 1:]), np.uint8)
    wide = np.zeros((len(raw) // 3, 4), np.uint8)
    wide[:, :3] = raw.reshape(-1, 3)
    return np.unique(wide.view(np.uint32))


def _branches(fingerprint: str) -> tuple[list[str], list[str], list[int]]:
    """Digests of sections and of paragraphs, and the first paragraph of every section (plus the total)."""
    sections, paragraphs = ([part[i:i + PARAGRAPH_DIGITS] for i in range(0, len(part), PARAGRAPH_DIGITS)]
                            for part in fingerprint.split("/")[1:3])
    closing = [i + 1 for i, p in enumerate(paragraphs[:-1])
               if int.from_bytes(bytes.fromhex(p), "little") % SECTION_PARAGRAPHS == 0]
    return sections, paragraphs, [0, *closing, len(paragraphs)]


def _differences(a: list[str], b: list[str]) -> list[tuple[int, int, int, int]]:
    """Ranges of ``a`` and ``b`` that differ when both are aligned in order."""
    return [places for kind, *places in SequenceMatcher(None, a, b, autojunk=False).get_opcodes() if kind != "equal"]


def changed_paragraphs(a: str, b: str) -> list[int]:
    """Places in ``a`` where ``b`` has other paragraphs, none, or more before that place."""
    if a[:32] == b[:32]:
        return []
    (top_a, low_a, first_a), (top_b, low_b, first_b) = _branches(a), _branches(b)
    places = set()
    for i, i_end, j, j_end in _differences(top_a, top_b):
        start = first_a[i]
        for k, k_end, _, _ in _differences(low_a[start:first_a[i_end]], low_b[first_b[j]:first_b[j_end]]):
            places.update(range(start + k, start + max(k_end, k + 1)))
    return sorted(places)


def _with_next(docs: DataFrame) -> DataFrame:
    """Rows in buckets of falling ids; each bucket ends with a copy (guest) of the next one's first row."""
    text = F.coalesce("text", F.lit(""))
    rows = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.xxhash64(text).alias("tie"),
                       (-F.coalesce(F.col("doc_id").cast("double"), F.lit(float("-inf")))).alias("place"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    steps = max(1, size // BUCKET_BYTES)
    cuts = rows.where("doc_id is not null").approxQuantile(
        "place", [k / steps for k in range(1, steps)], 0.1 / steps) if steps > 1 else []
    splits = [float("-inf"), *sorted(set(cuts)), float("inf")]
    if len(splits) == 2:
        splits.insert(1, 0.0)
    rows = Bucketizer(splits=splits, inputCol="place", outputCol="bucket").transform(rows)
    order = [F.col("doc_id").desc_nulls_last(), F.col("tie")]
    key = F.struct("place", F.coalesce(-F.col("doc_id"), F.lit(2**63 - 1)).alias("down"), "tie")
    firsts = rows.groupBy("bucket").agg(F.min(key).alias("first")).orderBy("bucket").collect()
    before = [(firsts[k - 1].bucket, r.first.down, r.first.tie) for k, r in enumerate(firsts)]
    guests = rows.withColumn("down", F.coalesce(-F.col("doc_id"), F.lit(2**63 - 1))).drop("bucket").join(
        F.broadcast(docs.sparkSession.createDataFrame(before, "bucket double, down long, tie long")), ["down", "tie"])
    both = rows.withColumn("guest", F.lit(False)).unionByName(guests.drop("down").withColumn("guest", F.lit(True)))
    return both.repartition(len(firsts) or 1, "bucket").sortWithinPartitions("bucket", "guest", *order) \
        .select("bucket", "guest", "doc_id", "text")


def compared_with_edits(docs: DataFrame) -> DataFrame:
    """Fingerprint every text of ``docs`` (doc_id, text), and the same text with its end replaced.

    In the edited text the last third of the characters (rounded down) gives way to as
    many first characters of the next document, by falling id; the first follows the
    last. Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint,
    near_edited and near_next (likeness to the edited text and to the next document).

    Null texts count as empty; all empty texts are alike. Rows without an id come last,
    rows with one id in the order of their texts' hashes.
    """
    def run(batches: Iterator[pa.RecordBatch]):
        held = None
        for batch in batches:
            rows = batch if held is None else pa.concat_batches([held, batch])
            held = rows.slice(max(0, len(rows) - 1))
            texts = rows.column("text").to_pylist()
            bucket, guest = rows.column("bucket").to_pylist(), rows.column("guest").to_pylist()
            use = [i for i in range(len(rows) - 1) if not guest[i] and bucket[i] == bucket[i + 1]]
            edited = []
            for i in use:
                cut = len(texts[i]) // 3
                edited.append(texts[i][:len(texts[i]) - cut] + texts[i + 1][:cut])
            own, new = fingerprints(rows.column("text")), fingerprints(pa.array(edited, pa.string()))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id").take(pa.array(use, pa.int64())),
                 pa.array([len(texts[i]) for i in use], pa.int64()),
                 pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                 pa.array([own[i] for i in use], pa.string()), pa.array(new, pa.string()),
                 pa.array([likeness(own[i], e) for i, e in zip(use, new, strict=True)], pa.float64()),
                 pa.array([likeness(own[i], own[i + 1]) for i in use], pa.float64())],
                ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])

    return _with_next(docs).mapInArrow(
        run, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, "
        "near_edited double, near_next double")
