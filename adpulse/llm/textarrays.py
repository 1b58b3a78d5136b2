"""Texts of an Arrow batch as flat numpy arrays: bytes, words and hashes.

A batch is walked in blocks of about one megabyte that end at text boundaries,
so temporary arrays stay small whatever the batch size; one longer text makes a
block of its own. Null texts count as empty.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20

#: Space and the control characters 0x09 to 0x0D separate words.
IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
#: Every ASCII character that is no letter or digit separates plain words.
NOT_PLAIN = np.array([b < 0x80 and not chr(b).isalnum() for b in range(256)])
#: A-Z to a-z, all other bytes as they are.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15 | 1
_BYTE_CODES = np.random.default_rng(20240229).integers(1, 2**64, 256, dtype=np.uint64)


class TextBlock(NamedTuple):
    """Rows ``first`` .. ``first + len(offsets) - 1`` of a batch; ``offsets`` index ``data``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray


def text_blocks(column: pa.Array, limit: int = BLOCK_BYTES) -> Iterator[TextBlock]:
    """Cut a text column into blocks of at most ``limit`` bytes (one longer text stays whole)."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    if column.null_count:
        column = pc.fill_null(column, "")
    if not len(column):
        return
    wide = pa.types.is_large_string(column.type)
    _, offset_buffer, data_buffer = column.buffers()
    offsets = np.frombuffer(offset_buffer, np.int64 if wide else np.int32)
    offsets = offsets[column.offset:column.offset + len(column) + 1].astype(np.int64)
    data = np.frombuffer(data_buffer, np.uint8) if data_buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield TextBlock(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(32))
    x = x * np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    x *= np.uint64(0xD6E8FEB86659FD93)
    x ^= x >> np.uint64(32)
    return x


class _Powers:
    """Powers of the hash base and of its inverse modulo 2**64, grown on demand."""

    up = np.ones(1, np.uint64)
    down = np.ones(1, np.uint64)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(cls.up) < n:
            size = 1 << (n - 1).bit_length()
            inverse = pow(_BASE, -1, 2**64)
            steps = np.ones((2, size), np.uint64)
            steps[0, 1:], steps[1, 1:] = _BASE, inverse
            cls.up, cls.down = np.multiply.accumulate(steps, axis=1)
        return cls.up, cls.down


def byte_sums(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Running sums of weighted bytes, and factors that free a difference of them from its place.

    ``(sums[end] - sums[start]) * factors[start]`` depends on the bytes between only.
    """
    up, down = _Powers.upto(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[data] * up[:len(data)], out=sums[1:])
    return sums, down


#: Primes below 2**31: products of two residues fit in 64 bits.
PRIMES = (2**31 - 1, 2**31 - 19)


def _modulo(x: np.ndarray, prime: int) -> np.ndarray:
    return x - x // np.uint64(prime) * np.uint64(prime)


#: Powers are kept for the places within a chunk and for the chunks, so their tables stay small.
CHUNK = 1 << 16


@cache
def _residue_powers(prime: int, inverse: bool) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash base (or its inverse) for each place in a chunk, and for the first place of each chunk."""
    base = pow(_BASE % prime, -1 if inverse else 1, prime)
    tables = []
    for step in (base, pow(base, CHUNK, prime)):
        powers = np.ones(1, np.uint64)
        while len(powers) < CHUNK:
            powers = np.concatenate([powers, _modulo(powers * np.uint64(pow(step, len(powers), prime)), prime)])
        tables.append(powers)
    return tuple(tables)


def _weighted_sums(data: np.ndarray, prime: int) -> np.ndarray:
    """Running sums of the bytes' codes times the power of the base that belongs to their place."""
    places, chunks = _residue_powers(prime, False)
    codes, sums = _BYTE_CODES % np.uint64(prime), np.zeros(len(data) + 1, np.uint64)
    for k in range(0, len(data), CHUNK):
        part = codes[data[k:k + CHUNK]]
        sums[k + 1:k + 1 + len(part)] = _modulo(_modulo(part * places[:len(part)], prime) * chunks[k // CHUNK], prime)
    return np.cumsum(sums, out=sums)


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of ``data[starts:ends]``; equal contents have equal hashes anywhere.

    Polynomials modulo two primes: modulo a power of two, some simple patterns of two
    letters would collide whatever the base.
    """
    if not len(starts):
        return np.zeros(0, np.uint64)
    both = (ends - starts).astype(np.uint64)
    for prime in PRIMES:
        places, chunks = _residue_powers(prime, True)
        sums = _weighted_sums(data, prime)
        back = _modulo(places[starts % CHUNK] * chunks[starts // CHUNK], prime)
        both = mix(both) + _modulo(_modulo(sums[ends] - sums[starts], prime) * back, prime)
    return mix(both)


def word_spans(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each text the index of its first word (plus the total).

    ``between`` says for each byte value whether it separates words.
    """
    inside = np.zeros(len(data) + 1, bool)
    np.logical_not(between[data], out=inside[:-1])
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    cuts = offsets[1:-1]
    cuts = cuts[(cuts > 0) & (cuts < len(data))]
    first[cuts] = inside[cuts]
    last = inside[:-1] & ~inside[1:]
    last[cuts - 1] = inside[cuts - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def word_hashes(data: np.ndarray, offsets: np.ndarray, between: np.ndarray = IS_SPACE) \
        -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased words of every text, and each text's range in them."""
    starts, ends, ranges = word_spans(data, offsets, between)
    return span_hashes(LOWER[data], starts, ends), ranges


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Sorted distinct hashes of ``size`` consecutive words; fewer words make one shingle."""
    return np.unique(shingles_in_order(words, min(size, len(words))))


def shingles_in_order(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each place on, as far as there are so many."""
    if not size or len(words) < size:
        return np.zeros(0, np.uint64)
    total = words[:len(words) - size + 1].copy()
    for k in range(1, size):
        total = mix(total) + words[k:len(words) - size + 1 + k]
    return mix(total + np.uint64(size))
