"""Token ids of a corpus as flat binary files, in order of document id.

Each partition writes three files: its token ids (unsigned 16-bit, or 32-bit for
larger vocabularies), the 64-bit offset of every document in them, and the document
ids. Prefix sums over the partitions' totals give the place of each partition in the
whole corpus. Files are named per attempt; only those of attempts that succeeded are
listed, so a lost executor leaves nothing wrong behind.
"""

from __future__ import annotations

import uuid
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adpulse.llm.pretokens import kept_with, remembering, token_ids
from adpulse.session import staged

NO_ID = np.iinfo(np.int64).min
PART_SCHEMA = "part long, file string, documents long, tokens long"
FILES_SCHEMA = "file string, base long, width long"


def _encoder(vocabulary: str):
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()

    def encode(words: list[bytes]) -> list[bytes]:
        found = tokenizer.encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return [array("I", x.ids).tobytes() for x in found]

    special = tuple(t.content.encode() for t in tokenizer.get_added_tokens_decoder().values())
    return remembering(encode), special


def write_tokens(docs: DataFrame, vocabulary: str, path: str, end: int = 0) -> DataFrame:
    """Write the token ids of ``docs`` (doc_id, text), each text closed by ``end``, below ``path``.

    ``vocabulary`` is the content of a tokenizers JSON file with a byte-level
    vocabulary. Returns one row per partition: file (without its ending), base (tokens
    before it) and width (bytes per id).

    Null texts count as empty: they consist of the end id. Rows without an id come
    first; rows with one id stay side by side, in the order of their texts' hashes.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast(vocabulary)
    width = 2 if Tokenizer.from_str(vocabulary).get_vocab_size() <= 1 << 16 and end < 1 << 16 else 4
    folder, place = fs.FileSystem.from_uri(path)
    folder.create_dir(place, recursive=True)

    def run(batches: Iterator[pa.RecordBatch]):
        encode, special = kept_with(shared, _encoder)
        part, name = TaskContext.get().partitionId(), uuid.uuid4().hex
        store, below = fs.FileSystem.from_uri(path)
        total, documents = 0, 0
        with (store.open_output_stream(f"{below}/{name}.tokens") as tokens,
              store.open_output_stream(f"{below}/{name}.offsets") as offsets,
              store.open_output_stream(f"{below}/{name}.documents") as names):
            offsets.write(np.int64(0).tobytes())
            for batch in batches:
                names.write(batch.column("doc_id").fill_null(NO_ID).to_numpy().tobytes())
                for _, ids, bounds in token_ids(batch.column("text"), encode, special):
                    closed = np.insert(ids, bounds[1:], end).astype(f"<u{width}")
                    tokens.write(closed.tobytes())
                    offsets.write((total + bounds[1:] + np.arange(1, len(bounds))).astype("<i8").tobytes())
                    total, documents = total + len(closed), documents + len(bounds) - 1
        yield pa.RecordBatch.from_pylist([{"part": part, "file": name, "documents": documents, "tokens": total}])

    ordered = docs.select(F.col("doc_id").cast("long"), "text").repartitionByRange("doc_id") \
        .sortWithinPartitions("doc_id", F.xxhash64("text"))
    parts = staged(ordered.mapInArrow(run, PART_SCHEMA), "token-files").where("documents > 0").orderBy("part").collect()
    bases = np.cumsum([0, *(p.tokens for p in parts)]).tolist()
    return spark.createDataFrame([(f"{path}/{p.file}", b, width) for p, b in zip(parts, bases[:-1], strict=True)],
                                 FILES_SCHEMA)


def _open(path: str, kind: str) -> np.ndarray:
    """A file's numbers: mapped into memory where the folder is mounted, read otherwise."""
    store, place = fs.FileSystem.from_uri(path)
    if isinstance(store, fs.LocalFileSystem):
        return np.memmap(place, kind, "r")
    with store.open_input_file(place) as file:
        return np.frombuffer(file.read(), kind)


def read_tokens(files: DataFrame) -> DataFrame:
    """doc_id, start (tokens before the document), n_tokens and ids_crc32 of every stored document.

    The checksum is taken over the ids as little-endian unsigned 32-bit integers.
    """
    def run(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for row in batch.to_pylist():
                tokens = _open(f"{row['file']}.tokens", f"<u{row['width']}")
                bounds = _open(f"{row['file']}.offsets", "<i8")
                names = _open(f"{row['file']}.documents", "<i8")
                for at in range(0, len(names), 10_000):
                    cut = bounds[at:at + 10_001]
                    sums = [zlib.crc32(tokens[a:b].astype("<u4")) for a, b in
                            zip(cut[:-1].tolist(), cut[1:].tolist(), strict=True)]
                    ids = np.array(names[at:at + 10_000])
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(ids, mask=ids == NO_ID), pa.array(row["base"] + cut[:-1]),
                         pa.array(np.diff(cut)), pa.array(sums, pa.int64())],
                        ["doc_id", "start", "n_tokens", "ids_crc32"])

    spread = files.repartition(max(1, files.count()), "file")
    return spread.mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")
