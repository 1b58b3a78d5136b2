"""Exact byte-pair encoding by dynamic programming over prefixes.

In the encoding of a text every prefix ends with one certain token. It is found
among the vocabulary's strings that end there: the one that may stand after the
last token of the prefix before it. Following these tokens back from the end gives
the encoding, without simulating merges.
"""

from __future__ import annotations

import hashlib
import json
from collections.abc import Iterator

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, IntegerType

from adpulse.llm.pretokens import kept_with, remembering, take_ragged, token_ids


def _byte_letters() -> dict[str, int]:
    """The printable letter that stands for each byte in byte-level vocabularies."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + k): b for k, b in enumerate(rest)}


class PairEncoder:
    """Encoder and decoder of a byte-level vocabulary file (JSON text)."""

    def __init__(self, vocabulary: str):
        model = json.loads(vocabulary)
        letters = _byte_letters()
        ids = model["model"]["vocab"]
        spelled = {i: bytes(letters[c] for c in token) for token, i in ids.items()
                   if all(c in letters for c in token)}
        added = {t["id"]: t["content"].encode() for t in model["added_tokens"]}
        self.special = tuple(added.values())
        self.added = {text: np.uint32(i).tobytes() for i, text in added.items()}
        spelled |= added
        self.spelled = [spelled.get(i, b"") for i in range(max(spelled) + 1)]

        self.rank: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}
        for rank, merge in enumerate(model["model"]["merges"]):
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = ids[left], ids[right]
            self.rank[pair] = rank
            self.parts.setdefault(ids[left + right], (rank, *pair))
        self.automaton = ahocorasick.Automaton()
        for i, text in spelled.items():
            if i not in added and (len(text) == 1 or i in self.parts):
                self.automaton.add_word(text.decode("latin-1"), (i, len(text)))
        self.automaton.make_automaton()
        self.together: dict[tuple[int, int], bool] = {}

    def _stay_apart(self, left: int, right: int) -> bool:
        """Whether two tokens side by side are never merged across their border.

        Undoes their merges from the latest on. The tokens then next to the border
        existed at one time; a merge of the two that came before the ones undone
        would have joined them.
        """
        base, never = (-1, -1, -1), len(self.rank)
        left_end = right_end = never
        while True:
            rank = self.rank.get((left, right), never)
            if rank < left_end and rank <= right_end and rank != never:
                return False
            made_left, made_right = self.parts.get(left, base), self.parts.get(right, base)
            if made_left[0] > made_right[0]:
                left_end, left = made_left[0], made_left[2]
            elif made_right[0] >= 0:
                right_end, right = made_right[0], made_right[1]
            else:
                return True

    def encode_word(self, word: bytes) -> list[int]:
        last: list[tuple[int, int] | None] = [None] * (len(word) + 1)
        together = self.together
        for end, found in self.automaton.iter(word.decode("latin-1")):
            if last[end + 1] is None:
                token, size = found
                start = end + 1 - size
                if start:
                    before = last[start]
                    if before is None:
                        continue
                    pair = before[0], token
                    fits = together.get(pair)
                    if fits is None:
                        fits = together[pair] = self._stay_apart(*pair)
                    if not fits:
                        continue
                last[end + 1] = found
        ids, at = [], len(word)
        while at:
            token, size = last[at]
            ids.append(token)
            at -= size
        return ids[::-1]

    def encode(self, words: list[bytes]) -> list[bytes]:
        """Ids of every word as unsigned 32-bit integers."""
        if len(self.together) > 500_000:
            self.together.clear()
        return [self.added.get(w) or np.array(self.encode_word(w), np.uint32).tobytes() for w in words]


def _encoder(vocabulary: str):
    encoder = PairEncoder(vocabulary)
    table = lambda texts: (np.frombuffer(b"".join(texts), np.uint8),
                           np.concatenate([[0], np.cumsum([len(t) for t in texts])]))
    return (remembering(encoder.encode), encoder.special, table(encoder.spelled),
            table([b"%d," % i for i in range(len(encoder.spelled))]))


def encoded(docs: DataFrame, vocabulary: str) -> DataFrame:
    """Token ids of every whole text of ``docs`` under a byte-level vocabulary, and the text they decode to.

    ``vocabulary`` is the content of the vocabulary's JSON file. Its special strings
    inside a text become their special tokens. Returns all columns of ``docs`` with
    token_ids, ids_sha256 (of the decimal ids joined by commas) and decoded added,
    in place of columns of these names. Null and empty texts give no ids and decode to
    an empty text.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    added = ("token_ids", "ids_sha256", "decoded")
    others = [c for c in docs.columns if c not in added]

    def run(batches: Iterator[pa.RecordBatch]):
        encode, special, spelled, decimal = kept_with(shared, _encoder)
        for batch in batches:
            for first, ids, bounds in token_ids(batch.column("text"), encode, special):
                text, text_bounds = take_ragged(*spelled, ids)
                digits, digit_bounds = take_ragged(*decimal, ids)
                digests = [hashlib.sha256(digits[a:max(a, b - 1)]).hexdigest() for a, b in
                           zip(digit_bounds[bounds[:-1]].tolist(), digit_bounds[bounds[1:]].tolist(), strict=True)]
                raw, at = text.tobytes(), text_bounds[bounds].tolist()
                decoded = [raw[a:b].decode("utf-8", "replace") for a, b in zip(at[:-1], at[1:], strict=True)]
                rows = batch.slice(first, len(digests)).select(others)
                yield pa.RecordBatch.from_arrays(
                    [*rows.columns, pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)),
                                                             pa.array(ids.view(np.int32))),
                     pa.array(digests, pa.string()), pa.array(decoded, pa.string())], [*others, *added])

    schema = docs.select(others).schema.add("token_ids", ArrayType(IntegerType())).add("ids_sha256", "string") \
        .add("decoded", "string")
    return docs.mapInArrow(run, schema)
