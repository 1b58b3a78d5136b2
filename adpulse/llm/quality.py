"""Document quality from a linear-chain conditional random field over lines.

Each line is good or bad, judged by its own features, those of the lines next to it
and the labels next to it. The probability that a line is good, averaged over the
document by line length, gives the document's score.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from adpulse.llm.textarrays import span_hashes, text_blocks, word_spans

#: Labelled documents that the model is fitted on, at most.
SAMPLE = 4000
#: Bytes of their texts, at most.
SAMPLE_BYTES = 16 << 20
#: Lines of a training chain; longer documents make several.
CHAIN = 64

_KINDS = [np.array([test(chr(b)) if b < 0x80 else False for b in range(256)], np.uint8) for test in (
    str.isupper, str.islower, str.isdigit, lambda c: c in ".,;:'\"-()", lambda c: c in "!?",
    lambda c: c.isprintable() and not c.isalnum() and c not in " .,;:'\"-()!?")]


class Lines(NamedTuple):
    """Features and lengths of all lines of a block, and each text's range in them."""

    features: np.ndarray
    lengths: np.ndarray
    ranges: np.ndarray


def line_features(data: np.ndarray, offsets: np.ndarray) -> Lines:
    """Features of every line, with those of the line before and after it."""
    first = np.zeros(len(data) + 1, bool)
    first[np.flatnonzero(data == 0x0A) + 1] = True
    heads = offsets[:-1][np.diff(offsets) > 0]
    first[heads] = True
    first[-1] = False
    starts = np.flatnonzero(first)
    ranges = np.searchsorted(starts, offsets)
    lengths = np.diff(np.append(starts, len(data)))
    if not len(starts):
        return Lines(np.zeros((0, 0)), lengths, ranges)
    counts = np.stack([np.add.reduceat(kind[data], starts, dtype=np.int64) for kind in _KINDS])
    begin, end, _ = word_spans(data, offsets)
    line = np.searchsorted(starts, begin, "right") - 1
    words = np.bincount(line, minlength=len(starts))
    distinct = np.unique(span_hashes(data, begin, end) ^ (line.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)),
                         return_index=True)[1]
    different = np.bincount(line[distinct], minlength=len(starts))
    upper, lower = counts[0], counts[1]
    shares = counts[2:] / lengths
    own = np.column_stack([
        np.log1p(lengths) / 5, upper / np.maximum(upper + lower, 1), shares.T, np.minimum(20 * shares.T, 1),
        lengths / np.maximum(words, 1) / 10, different / np.maximum(words, 1), words < 3])
    before, after = np.zeros_like(own), np.zeros_like(own)
    before[1:], after[:-1] = own[:-1], own[1:]
    opens = np.isin(starts, heads, assume_unique=True)
    before[opens] = 0
    after[np.flatnonzero(opens[1:])] = 0
    return Lines(np.column_stack([own, before, after, np.ones(len(own))]), lengths, ranges)


def good_probabilities(scores: np.ndarray, ranges: np.ndarray, links: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over all chains at once.

    ``scores`` says how much rather than bad each line is good, ``links`` (2 by 2) the
    same of two labels in a row. Returns each line's probability of being good, and the
    summed probabilities of the four label pairs.
    """
    lengths = np.diff(ranges)
    order = np.argsort(-lengths, kind="stable")
    starts, lengths = ranges[:-1][order], lengths[order]
    own = np.exp(np.stack([np.minimum(-scores, 0), np.minimum(scores, 0)], axis=1))
    steps = np.exp(links - links.max())
    forward, backward = np.empty_like(own), np.ones_like(own)
    live = np.searchsorted(-lengths, -np.arange(1, (lengths.max() if len(lengths) else 0) + 1), "right")
    for t, n in enumerate(live):
        at = starts[:n] + t
        x = own[at] if t == 0 else own[at] * (forward[at - 1] @ steps)
        forward[at] = x / x.sum(1, keepdims=True)
    for t in range(len(live) - 2, -1, -1):
        at = starts[:live[t + 1]] + t
        x = (own[at + 1] * backward[at + 1]) @ steps.T
        backward[at] = x / x.sum(1, keepdims=True)
    both = forward * backward
    good = both[:, 1] / both.sum(1)
    inner = np.ones(len(scores), bool)
    inner[ranges[:-1][np.diff(ranges) > 0]] = False
    at = np.flatnonzero(inner)
    pairs = forward[at - 1][:, :, None] * steps * (own[at] * backward[at])[:, None, :]
    return good, (pairs / pairs.sum((1, 2), keepdims=True)).sum(0)


class LineModel(NamedTuple):
    weights: np.ndarray
    links: np.ndarray
    center: np.ndarray
    spread: np.ndarray
    slope: float
    offset: float

    def document_scores(self, lines: Lines) -> np.ndarray:
        """Probability that each document is good; one without text counts as average."""
        share = np.full(len(lines.ranges) - 1, 0.5)
        if len(lines.lengths):
            x = (lines.features - self.center) / self.spread
            good, _ = good_probabilities(x @ self.weights, lines.ranges, self.links)
            sums = np.concatenate([[0], np.cumsum(good * lines.lengths)])
            total = np.concatenate([[0], np.cumsum(lines.lengths)])
            has = np.diff(lines.ranges) > 0
            share[has] = (np.diff(sums[lines.ranges]) / np.maximum(np.diff(total[lines.ranges]), 1))[has]
        return 1 / (1 + np.exp(-(self.slope * share + self.offset)))


def _calibrated(share: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Logistic regression of the document label on the share of good text."""
    x, w = np.column_stack([share, np.ones(len(share))]), np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ w))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 1e-2 * np.eye(2)
        w += np.linalg.solve(hessian, x.T @ (labels - p) - 1e-2 * w)
    return float(w[0]), float(w[1])


def fit_lines(texts: list[str], labels: np.ndarray, rounds: int = 200, penalty: float = 1e-3) -> LineModel:
    """Fit the field by gradient ascent; every line takes its document's label."""
    blocks = [line_features(b.data, b.offsets) for b in text_blocks(pa.array(texts, pa.string()))]
    before = np.cumsum([0, *(len(b.lengths) for b in blocks)])
    lines = Lines(np.concatenate([b.features for b in blocks if len(b.lengths)]) if before[-1] else np.zeros((0, 0)),
                  np.concatenate([np.zeros(0), *(b.lengths for b in blocks)]),
                  np.concatenate([*(b.ranges[:-1] + n for b, n in zip(blocks, before[:-1], strict=True)), before[-1:]]))
    if not len(lines.lengths) or labels.min() == labels.max():
        known = float(labels.mean()) if len(labels) else 0.5
        odds = np.log((known + 0.01) / (1.01 - known))
        width = line_features(np.zeros(1, np.uint8), np.array([0, 1])).features.shape[1]
        return LineModel(np.zeros(width), np.zeros((2, 2)), np.zeros(width), np.ones(width), 0.0, float(odds))
    center, spread = lines.features.mean(0), lines.features.std(0) + 1e-6
    center[-1], spread[-1] = 0, 1
    x = (lines.features - center) / spread
    truth = np.repeat(labels, np.diff(lines.ranges))
    cuts = [np.arange(a, b, CHAIN) for a, b in zip(lines.ranges[:-1], lines.ranges[1:], strict=True)]
    chains = np.append(np.concatenate(cuts), len(x))
    inner = np.ones(len(x), bool)
    inner[chains[:-1]] = False
    at = np.flatnonzero(inner)
    seen = np.zeros((2, 2))
    np.add.at(seen, (truth[at - 1].astype(int), truth[at].astype(int)), 1)
    values = np.zeros(x.shape[1] + 4)
    speed, size = np.zeros_like(values), np.zeros_like(values)
    for t in range(1, rounds + 1):
        good, pairs = good_probabilities(x @ values[:-4], chains, values[-4:].reshape(2, 2))
        up = np.concatenate([x.T @ (truth - good), (seen - pairs).reshape(-1)]) / len(x) - penalty * values
        speed, size = 0.9 * speed + 0.1 * up, 0.99 * size + 0.01 * up ** 2
        values += 0.1 * (speed / (1 - 0.9 ** t)) / (np.sqrt(size / (1 - 0.99 ** t)) + 1e-8)
    model = LineModel(values[:-4], values[-4:].reshape(2, 2), center, spread, 1.0, 0.0)
    raw = model.document_scores(lines)
    slope, offset = _calibrated(np.log(raw / (1 - raw)), labels)
    return model._replace(slope=slope, offset=offset)


def fitted(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, sample_bytes: int = SAMPLE_BYTES) -> LineModel:
    """Fit on documents with a quality label, chosen by hash of their id.

    At most ``sample`` of them are used, with ``sample_bytes`` bytes of text in all. Of
    several rows with one id, the least text and label count.
    """
    known = labels.where("quality in (0, 1)").groupBy("doc_id").agg(F.min("quality").alias("quality"))
    chosen = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(sample)
    texts = docs.where("text is not null").select("doc_id", "text")
    sizes = texts.select("doc_id", F.octet_length("text").alias("size")).join(F.broadcast(chosen), "doc_id") \
        .groupBy("doc_id", "quality").agg(F.max("size").alias("size")).orderBy(F.xxhash64("doc_id"), "doc_id").collect()
    room = int(np.searchsorted(np.cumsum([r["size"] for r in sizes]), sample_bytes, "right"))
    if not room:
        return fit_lines([], np.zeros(0))
    used = docs.sparkSession.createDataFrame([(r.doc_id, r.quality) for r in sizes[:room]], "doc_id long, quality long")
    rows = texts.join(F.broadcast(used), "doc_id").groupBy("doc_id", "quality").agg(F.min("text").alias("text")).collect()
    rows.sort(key=lambda r: r.doc_id)
    return fit_lines([r.text for r in rows], np.array([r.quality for r in rows], float))


def quality_scores(docs: DataFrame, labels: DataFrame, trained: Column, name: str = "score") -> DataFrame:
    """``docs`` with the probability that each row's whole text is of good quality.

    Learns from the rows of ``labels`` (doc_id, quality) for which ``trained`` holds. Only
    the text counts; null and empty texts get the score of a half good text. Any column
    called ``name`` is replaced. Without labels of both kinds all scores are equal.
    """
    model = docs.sparkSession.sparkContext.broadcast(fitted(docs, labels.where(trained)))
    others = [c for c in docs.columns if c != name]

    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            scores = [np.zeros(0)]
            for block in text_blocks(batch.column("text")):
                scores.append(model.value.document_scores(line_features(block.data, block.offsets)))
            yield pa.RecordBatch.from_arrays(
                [*batch.select(others).columns, pa.array(np.concatenate(scores))], [*others, name])

    return docs.mapInArrow(run, docs.select(others).schema.add(name, "double"))
