"""Chat formatting: conversations as token ids with a mask of the tokens to learn from.

Roles and texts are encoded one by one; reserved ids beyond the vocabulary mark where
turns begin and end, so no text can take their place. In the written form of the marks,
control strings that occur inside a text are escaped, which reading back undoes.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from adpulse.llm.batches import as_batches, rows_of
from adpulse.llm.pretokens import WordEncoder, remembering, token_ids

#: Tokens after which a conversation goes on in a further row; one turn is never split.
PIECE_TOKENS = 1 << 20
#: Turns that are encoded at once.
TURNS = 500

FORMATTED_SQL = "conv_id long, piece int, token_ids array<int>, loss_mask array<tinyint>"
FORMATTED = pa.schema([("conv_id", pa.int64()), ("piece", pa.int32()), ("token_ids", pa.list_(pa.int32())),
                       ("loss_mask", pa.list_(pa.int8()))])
TURNS_READ = pa.schema([("conv_id", pa.int64()), ("n_turns", pa.int64()), ("turns_sha256", pa.string()),
                        ("loss_chars", pa.int64()), ("loss_sha256", pa.string()), ("formatted_chars", pa.int64())])


@dataclass(frozen=True)
class ChatTemplate:
    """Control strings: ``chat`` opens a conversation, each turn is ``turn`` role ``body`` text ``end``.

    Each control string must start with a character that stands in none of them again, so
    that occurrences cannot overlap. ``learned`` lists the roles whose texts are learned.
    """

    chat: str = "<s>"
    turn: str = "[INST]"
    body: str = "[/INST]"
    end: str = "</s>"
    learned: tuple[str, ...] = ("assistant",)

    @property
    def controls(self) -> tuple[str, str, str, str]:
        return self.chat, self.turn, self.body, self.end

    def __post_init__(self):
        heads, rest = {c[:1] for c in self.controls}, "".join(c[1:] for c in self.controls)
        if len(set(self.controls)) < 4 or any(not h or h in rest or h == "\\" for h in heads):
            raise ValueError("control strings must differ, and start with characters that don't recur in them")

    @property
    def _written(self) -> re.Pattern:
        """A control string, or its escaped form: backslashes after the first character."""
        heads = "|".join(f"(?<={re.escape(c[0])})(\\\\*)(?={re.escape(c[1:])})" for c in self.controls)
        return re.compile(heads)

    def escaped(self, text: str) -> str:
        """The text with one more backslash inside everything that reads as a control string."""
        return self._written.sub(lambda m: m[0] + "\\", text)

    def unescaped(self, text: str) -> str:
        return self._written.sub(lambda m: m[0][1:], text)


@cache
def _tokenizer(vocabulary: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(vocabulary)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    tokenizer.encode_special_tokens = True
    return tokenizer


@cache
def _word_encoder(vocabulary: str) -> WordEncoder:
    def encode(words: list[bytes]) -> list[bytes]:
        found = _tokenizer(vocabulary).encode_batch_fast([w.decode() for w in words], add_special_tokens=False)
        return [np.array(x.ids, np.uint32).tobytes() for x in found]

    return remembering(encode)


def _marks(tokenizer: Tokenizer) -> np.ndarray:
    """The four reserved ids: the first that the vocabulary leaves free."""
    return tokenizer.get_vocab_size(with_added_tokens=True) + np.arange(4)


def formatted_chats(turns: DataFrame, vocabulary: str, template: ChatTemplate | None = None) -> DataFrame:
    """Token ids and loss mask of every conversation of ``turns`` (conv_id, turn, role, text).

    ``vocabulary`` is the content of a tokenizers JSON file with a byte-level vocabulary.
    One row per conversation (conv_id, piece, token_ids, loss_mask). Very long ones go on
    in further rows, numbered by ``piece``, that follow in the same partition. The mask is
    1 on the tokens of learned texts alone.

    Turns are taken by number, null first, then by role and text; repeated rows count each
    time. Null roles and texts count as empty, and rows without a conv_id as one
    conversation. Further columns are ignored.
    """
    template = template or ChatTemplate()
    shared = turns.sparkSession.sparkContext.broadcast(vocabulary)
    role, text = (F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("role", "text"))
    ordered = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role, text).repartition("conv_id") \
        .sortWithinPartitions("conv_id", "turn", "role", "text").select("conv_id", "role", "text")

    def encoded(rows):
        """Ids of each turn, and the length of its text's part before the closing mark."""
        _, turn, body, end = (np.array([m], np.uint32) for m in _marks(_tokenizer(shared.value)))
        segments = pa.array([template.escaped(s) for _, *both in rows for s in both])
        parts = [ids[a:b] for _, ids, bounds in token_ids(segments, _word_encoder(shared.value))
                 for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]
        for k, (conv, role, _) in enumerate(rows):
            name, content = parts[2 * k:2 * k + 2]
            yield conv, role in template.learned, len(content), np.concatenate([turn, name, body, content, end])

    def in_groups(rows):
        held = []
        for row in rows:
            held.append(row)
            if len(held) == TURNS:
                yield from encoded(held)
                held = []
        if held:
            yield from encoded(held)

    def pieces(batches):
        current, piece, parts, size, steps = object(), 0, [], 0, []

        def assembled():
            # +1 where a learned text starts and -1 where it ends: their running sum is the mask.
            change = np.zeros(size + 1, np.int8)
            for start, end in steps:
                change[start] += 1
                change[end] -= 1
            return current, piece, np.concatenate(parts).astype(np.int32), np.cumsum(change[:-1], dtype=np.int8)

        for conv, learned, length, turn in in_groups(rows_of(batches, TURNS)):
            if conv != current:
                if parts:
                    yield assembled()
                current, piece, parts, size, steps = conv, 0, [_marks(_tokenizer(shared.value))[:1]], 1, []
            elif size >= PIECE_TOKENS:
                yield assembled()
                piece, parts, size, steps = piece + 1, [], 0, []
            parts.append(turn)
            size += len(turn)
            if learned:
                steps.append((size - 1 - length, size - 1))
        if parts:
            yield assembled()

    def run(batches: Iterator[pa.RecordBatch]):
        return as_batches(pieces(batches), FORMATTED, lambda row: 5 * len(row[2]))

    return ordered.mapInArrow(run, FORMATTED_SQL)


def _arrays(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[int | None, np.ndarray, np.ndarray]]:
    """conv_id, token ids and mask of every row, without a Python object per token."""
    for batch in batches:
        ids, mask = batch.column("token_ids"), batch.column("loss_mask")
        for k, conv in enumerate(batch.column("conv_id").to_pylist()):
            yield conv, ids[k].values.to_numpy(), mask[k].values.to_numpy()


def read_chats(formatted: DataFrame, vocabulary: str, template: ChatTemplate | None = None) -> DataFrame:
    """Decode formatted conversations and describe what they hold, one row each.

    Columns: n_turns, turns_sha256 (of role, newline, text, newline of every turn),
    loss_chars and loss_sha256 (of all text under the loss mask) and formatted_chars (of the
    written form with its control strings). Pieces of a conversation must follow each
    other in one partition, as ``formatted_chats`` returns them.
    """
    template = template or ChatTemplate()
    shared = formatted.sparkSession.sparkContext.broadcast(vocabulary)

    def texts(ids: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
        # One by one: starting threads for a few short texts costs more than decoding them.
        decode = _tokenizer(shared.value).decode
        return [decode(ids[a:b].tolist(), skip_special_tokens=False) for a, b in zip(starts, ends, strict=True)]

    def conversations(batches):
        current, turns, masked, counts = object(), None, None, None
        first = int(_marks(_tokenizer(shared.value))[0])
        lengths = [len(c) for c in template.controls]
        for conv, ids, mask in _arrays(batches):
            if conv != current:
                if turns:
                    yield current, counts[0], turns.hexdigest(), counts[1], masked.hexdigest(), counts[2]
                current, turns, masked, counts = conv, hashlib.sha256(), hashlib.sha256(), [0, 0, 0]
            marks = np.flatnonzero(ids >= first)
            counts[2] += sum(lengths[m] for m in ids[marks] - first)
            begins = marks[ids[marks] == first + 1]
            inner = np.searchsorted(marks, begins)
            written = texts(ids, np.concatenate([begins, marks[inner + 1]]) + 1,
                            np.concatenate([marks[inner + 1], marks[inner + 2]]))
            counts[0] += len(begins)
            counts[2] += sum(map(len, written))
            for role, text in zip(written[:len(begins)], written[len(begins):], strict=True):
                turns.update(f"{template.unescaped(role)}\n{template.unescaped(text)}\n".encode())
            change = np.diff(mask, prepend=0, append=0)
            for text in texts(ids, np.flatnonzero(change == 1), np.flatnonzero(change == -1)):
                text = template.unescaped(text)
                masked.update(text.encode())
                counts[1] += len(text)
        if turns:
            yield current, counts[0], turns.hexdigest(), counts[1], masked.hexdigest(), counts[2]

    def run(batches: Iterator[pa.RecordBatch]):
        return as_batches(conversations(batches), TURNS_READ, lambda row: 200)

    return formatted.mapInArrow(run, "conv_id long, n_turns long, turns_sha256 string, loss_chars long, "
                                     "loss_sha256 string, formatted_chars long")
