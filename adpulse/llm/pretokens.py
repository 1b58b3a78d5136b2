"""Whole texts to token ids by way of their distinct pre-tokens.

Byte-level vocabularies never merge across pre-tokens, so a block of texts is cut
into them with array operations and only its distinct ones are encoded.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache
from weakref import WeakKeyDictionary

import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast

from adpulse.llm.textarrays import span_hashes, text_blocks

BLOCK_BYTES = 2 << 20
LETTER, NUMBER, OTHER, SPACE = range(4)
#: Endings that are split off after an apostrophe.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")

WordEncoder = Callable[[list[bytes]], list[bytes]]
#: What this process made of broadcast values.
_KEPT: WeakKeyDictionary[Broadcast, object] = WeakKeyDictionary()


@cache
def _kinds() -> np.ndarray:
    """Kind of every code point."""
    kinds = np.full(0x110000, OTHER, np.uint8)
    every = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    points = np.frombuffer(every.encode("utf-32-le"), np.uint32)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\p{White_Space}+")):
        for found in regex.finditer(pattern, every):
            kinds[points[found.start():found.end()]] = kind
    return kinds


def pretoken_spans(data: np.ndarray, offsets: np.ndarray, special: tuple[bytes, ...] = ()) \
        -> tuple[np.ndarray, np.ndarray]:
    """Byte offsets of all pre-tokens of a block (plus its end), and each text's range in them.

    Follows the usual byte-level pattern: contractions, letters, numbers and other
    characters, each with one space before it, then white space. Strings in
    ``special`` are pre-tokens of their own and end the text around them.
    """
    raw = data.tobytes()
    points = np.frombuffer(raw.decode().encode("utf-32-le"), np.uint32)
    at = np.flatnonzero((data & 0xC0) != 0x80)
    n = len(points)
    edge = np.zeros(n + 1, bool)
    edge[np.searchsorted(at, offsets)] = True
    edge[n] = True
    whole = [(f.start(), f.end()) for s in special for f in regex.finditer(regex.escape(s), raw)]
    for span in whole:
        edge[np.searchsorted(at, span)] = True

    kind = _kinds()[points]
    first = edge.copy()
    first[1:n] |= kind[1:] != kind[:-1]
    # White space before a word leaves its last character out; a space joins the word.
    last_space = np.flatnonzero((kind[:-1] == SPACE) & (kind[1:] != SPACE) & ~edge[1:n])
    first[last_space] = True
    first[last_space[points[last_space] == 0x20] + 1] = False
    quote = np.flatnonzero((points == 0x27) & first[:n] & ~edge[1:])
    for ending in CONTRACTIONS:
        hit = quote[quote + len(ending) < n]
        for k, letter in enumerate(ending, 1):
            hit = hit[(points[hit + k] == ord(letter)) & ~edge[hit + k]]
        first[hit + 1] = False
        first[hit + 1 + len(ending)] = True
    for start, end in whole:
        a, b = np.searchsorted(at, (start, end))
        first[a + 1:b] = False
    bounds = np.append(at, len(data))[np.flatnonzero(first)]
    return bounds, np.searchsorted(bounds, offsets)


def take_ragged(data: np.ndarray, offsets: np.ndarray, index: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate the slices ``index`` of ``data``; returns them and their offsets."""
    lengths = np.diff(offsets)[index]
    bounds = np.concatenate([[0], np.cumsum(lengths)])
    places = np.arange(bounds[-1]) + np.repeat(offsets[:-1][index] - bounds[:-1], lengths)
    return data[places], bounds


def token_ids(texts: pa.Array, encode: WordEncoder, special: tuple[bytes, ...] = ()) \
        -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """First row, token ids (unsigned 32-bit) and their offsets per text, block by block."""
    for block in text_blocks(texts, BLOCK_BYTES):
        bounds, ranges = pretoken_spans(block.data, block.offsets, special)
        _, first, places = np.unique(span_hashes(block.data, bounds[:-1], bounds[1:]),
                                     return_index=True, return_inverse=True)
        raw = block.data.tobytes()
        words = encode([raw[a:b] for a, b in zip(bounds[first].tolist(), bounds[first + 1].tolist(), strict=True)])
        ids = np.frombuffer(b"".join(words), np.uint32)
        offsets = np.concatenate([[0], np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) // 4)])
        ids, bounds = take_ragged(ids, offsets, places)
        yield block.first, ids, bounds[ranges]


def remembering(encode: WordEncoder, most: int = 500_000) -> WordEncoder:
    """``encode`` with a memory of at most about ``most`` words."""
    known: dict[bytes, bytes] = {}

    def run(words: list[bytes]) -> list[bytes]:
        if len(known) > most:
            known.clear()
        found = [*map(known.get, words)]
        missing = [i for i, ids in enumerate(found) if ids is None]
        new = [words[i] for i in missing]
        for i, word, ids in zip(missing, new, encode(new), strict=True):
            found[i] = known[word] = ids
        return found
    return run


def kept_with(shared: Broadcast, make: Callable):
    """``make(shared.value)``, made once and kept as long as this process holds the broadcast variable.

    A Python worker drops the variables of earlier stages, so an encoder and its memory
    of words don't take room from the stages that follow.
    """
    if shared not in _KEPT:
        _KEPT[shared] = make(shared.value)
    return _KEPT[shared]
