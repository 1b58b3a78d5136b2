"""Token counts with a stored cache keyed by content and tokenizer version.

Texts are looked up by the digest of their content; only distinct texts that the
cache lacks are encoded, and their counts are appended to it.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.textarrays import span_hashes, text_blocks
from adpulse.session import staged, work_dir

BLOCK_BYTES = 8 << 20
MARK = "▁"
CACHE_SCHEMA = "content string, n_tokens long"


class PieceCounter:
    """Numbers of tokens of whole texts under a sentencepiece model.

    If no piece of the model runs on into a following space and its normaliser keeps
    texts as they are, words are encoded once each and their counts added up.
    """

    def __init__(self, model: bytes):
        self.model = sentencepiece.SentencePieceProcessor(model_proto=model)
        pieces = (self.model.id_to_piece(i) for i in range(self.model.get_piece_size()))
        probe = "Ab  é\t\nﬁ Ａ "
        kept = MARK + probe.replace(" ", MARK)
        self.by_word = not any(MARK in p.lstrip(MARK) for p in pieces) and self.model.normalize(probe) == kept
        self.space = len(self.model.encode("a ")) - len(self.model.encode("a"))
        self.known: dict[str, int] = {}

    def _count(self, words: list[str]) -> list[int]:
        known = self.known
        if len(known) > 1_000_000:
            known.clear()
        new = [w for w in words if w not in known]
        known.update(zip(new, map(len, self.model.encode(new, num_threads=1)), strict=True))
        return [known[w] for w in words]

    def counts(self, texts: pa.Array) -> np.ndarray:
        if not self.by_word:
            return np.array([len(self.model.encode(t or "")) for t in texts.to_pylist()], np.int64)
        found = [np.zeros(0, np.int64)]
        for block in text_blocks(texts, BLOCK_BYTES):
            data, offsets = block.data, block.offsets
            space = data == 0x20
            first = space.copy()
            first[1:] &= ~space[:-1]
            heads = offsets[:-1][np.diff(offsets) > 0]
            first[heads] = True
            starts = np.flatnonzero(first)
            ends = np.append(starts[1:], len(data))
            # The model puts a space before a text; other words bring their own.
            inner = np.ones(len(starts), bool)
            inner[np.searchsorted(starts, heads)] = False
            bodies = starts + inner
            _, index, places = np.unique(span_hashes(data, bodies, ends), return_index=True, return_inverse=True)
            raw = data.tobytes()
            words = [raw[a:b].decode() for a, b in zip(bodies[index].tolist(), ends[index].tolist(), strict=True)]
            each = np.array([n if w else self.space for w, n in zip(words, self._count(words), strict=True)], np.int64)
            sums = np.concatenate([[0], np.cumsum(each[places])]).astype(np.int64)
            found.append(np.diff(sums[np.searchsorted(starts, offsets)]))
        total = np.concatenate(found)
        # A space mark in the text itself may join with the spaces around it.
        for row in np.flatnonzero(pc.match_substring(texts, MARK).fill_null(False)):
            total[row] = len(self.model.encode(texts[int(row)].as_py()))
        return total


@cache
def _counter(model: bytes) -> PieceCounter:
    return PieceCounter(model)


def _stored(spark: SparkSession, path: str) -> DataFrame:
    try:
        return spark.read.schema(CACHE_SCHEMA).parquet(path)
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], CACHE_SCHEMA)


def token_counts(docs: DataFrame, model: bytes, cache_path: str | None = None, limit: int = 4096) -> DataFrame:
    """Tokens of every whole text of ``docs`` (doc_id, text) under a sentencepiece model.

    ``model`` is the model file's content. Counts are kept below ``cache_path``, apart
    for every model; without a path the cache lasts for this call. Returns doc_id,
    n_bytes (UTF-8), n_tokens and over_limit (more than ``limit`` tokens). Begin and
    end tokens don't count.

    Null texts count as empty and have no tokens. Rows with equal texts are encoded
    once, whatever their ids.
    """
    spark = docs.sparkSession
    path = f"{cache_path or work_dir(spark, 'token-counts')}/model={hashlib.sha256(model).hexdigest()[:32]}"
    shared = spark.sparkContext.broadcast(model)
    text = F.coalesce("text", F.lit(""))
    texts = docs.select(F.col("doc_id").cast("long"), text.alias("text"), F.sha2(text, 256).alias("content"))

    def run(batches: Iterator[pa.RecordBatch]):
        counter = _counter(shared.value)
        for batch in batches:
            yield pa.RecordBatch.from_arrays(
                [batch.column("content"), pa.array(counter.counts(batch.column("text")))], ["content", "n_tokens"])

    rows = staged(texts.select("doc_id", F.octet_length("text").cast("long").alias("n_bytes"), "content"), "digests")
    missing = texts.select("content", "text").join(_stored(spark, path), "content", "left_anti")
    missing.dropDuplicates(["content"]).mapInArrow(run, CACHE_SCHEMA).write.mode("append").parquet(path)
    # Two runs at once may both have added a text.
    counts = _stored(spark, path).groupBy("content").agg(F.max("n_tokens").alias("n_tokens"))
    return rows.join(counts, "content").select(
        "doc_id", "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))
