"""One query per operator over the ``documents`` table of a folder, in production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from adpulse.llm.byte_pair import encoded
from adpulse.llm.decontamination import benchmark_passages
from adpulse.llm.fingerprints import compared_with_edits
from adpulse.llm.language_model import language_model_scores
from adpulse.llm.near_duplicates import near_duplicates
from adpulse.llm.quality import quality_scores
from adpulse.llm.repeated_spans import cut_repeats
from adpulse.llm.sharding import sharded
from adpulse.llm.token_counts import token_counts
from adpulse.llm.token_files import read_tokens, write_tokens
from adpulse.session import work_dir
from adpulse.sources.tables import read_table


def _fold(folds: int):
    """Fold of a document: the CRC-32 of its id as text, modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def tokenizer_file(name: str, folder: str | None = None) -> bytes:
    """Content of a vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def near_duplicate_components(spark: SparkSession, root: str) -> DataFrame:
    """Components of documents whose 3-word shingle sets have a Jaccard similarity of 0.85 or more."""
    return near_duplicates(read_table(spark, root, "documents"), shingle=3, threshold=0.85)


def document_shards(spark: SparkSession, root: str) -> DataFrame:
    """All documents in 24 shards of near-equal bytes."""
    placed = sharded(read_table(spark, root, "documents"), shards=24)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def document_log_probabilities(spark: SparkSession, root: str) -> DataFrame:
    """Language-model scores of all documents, learned from six of seven folds."""
    return language_model_scores(read_table(spark, root, "documents"), _fold(7) != 2)


def repeated_text_removed(spark: SparkSession, root: str) -> DataFrame:
    """All documents without the byte strings of 200 and more that also occur elsewhere."""
    cut = cut_repeats(read_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("row.doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def document_token_digests(spark: SparkSession, root: str) -> DataFrame:
    """Byte-pair encoding of all documents: token counts, digests of the ids and of the decoded text."""
    tokens = encoded(read_table(spark, root, "documents").select("doc_id", "text"),
                     tokenizer_file("byte_bpe_50k.json").decode())
    return tokens.select("doc_id", F.size("token_ids").cast("long").alias("n_tokens"), "ids_sha256",
                         F.sha2("decoded", 256).alias("decoded_sha256"))


def document_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Token counts of all documents under a sentencepiece model, with a cache that starts empty."""
    return token_counts(read_table(spark, root, "documents"), tokenizer_file("piece_bpe_32k.model"))


def stored_document_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Write the token ids of all documents to flat files and read them back."""
    return read_tokens(write_tokens(read_table(spark, root, "documents"),
                                    tokenizer_file("byte_bpe_50k.json").decode(), work_dir(spark, "tokens")))


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all documents, held against an edited text and the next document."""
    return compared_with_edits(read_table(spark, root, "documents"))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """Quality scores of all documents, learned from three of four folds."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(_fold(4) == 2, F.lit(False))
    scored = quality_scores(docs, read_table(spark, root, "labels"), ~held_out)
    return scored.select("doc_id", held_out.alias("held_out"), "score",
                         (F.col("score") >= 0.7).cast("int").alias("predicted"))


def documents_with_benchmark_passages(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark items found in the documents, with place and similarity."""
    return benchmark_passages(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
