"""Cleaning pipeline for a text corpus: quality, near copies, repeats, benchmarks, tokens.

Each stage takes (spark, docs, folder of the tables) and returns the rows it keeps.
Null and empty texts are judged like half good text and resemble no other; repeated rows are near copies of each other, so one of them stays. An empty table gives
an empty result, and further columns go through unchanged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.byte_pair import encoded
from adpulse.llm.decontamination import without_benchmark
from adpulse.llm.near_duplicates import without_near_duplicates
from adpulse.llm.quality import quality_scores
from adpulse.llm.queries import tokenizer_file
from adpulse.llm.repeated_spans import without_repeats
from adpulse.session import staged
from adpulse.sources.tables import read_table

#: Documents that score less are rejected.
LEAST_QUALITY = 0.5


def _unused(docs: DataFrame, name: str) -> str:
    """``name``, lengthened until no column is called so."""
    taken = {c.lower() for c in docs.columns}
    while name in taken:
        name += "_"
    return name


def good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject documents that the quality model finds bad rather than good."""
    score = _unused(docs, "quality_score")
    scored = quality_scores(docs, read_table(spark, root, "labels"), F.lit(True), score)
    return scored.where(F.col(score) >= LEAST_QUALITY).select(docs.columns)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return without_near_duplicates(docs)


def no_repeated_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut strings of 200 bytes and more that other places of the corpus have too."""
    return without_repeats(docs)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Reject documents that contain a benchmark passage."""
    return without_benchmark(docs, read_table(spark, root, "benchmark"))


def tokenized(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Add the token ids of every text as ``token_ids``, with their digest ``ids_sha256``."""
    kept = _unused(docs, "own_decoded")
    tokens = encoded(docs.withColumnRenamed("decoded", kept), tokenizer_file("byte_bpe_50k.json").decode())
    return tokens.drop("decoded").withColumnRenamed(kept, "decoded")


STAGES = [
    ("quality classifier", good_quality),
    ("near duplicates", one_of_near_copies),
    ("repeated text", no_repeated_text),
    ("benchmark decontamination", no_benchmark_text),
    ("byte-pair encoding", tokenized),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents table; each result is written before the next stage reads it."""
    docs = read_table(spark, root, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, root), "corpus")
    return docs
