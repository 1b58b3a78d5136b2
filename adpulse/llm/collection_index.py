"""Burrows-Wheeler transform of many short strings, built column by column.

Every round inserts the next ``COLUMNS`` symbols of each string, from its end to its
start. The transform lives in a file that a round reads once from front to back and
writes anew. Its order puts suffixes side by side that begin alike.
"""

from __future__ import annotations

import os
import tempfile

import numpy as np

#: Symbols of each string that one round inserts.
COLUMNS = 16
WORD = 8


def _ranks(values: np.ndarray) -> np.ndarray:
    """Number of smaller distinct values, for each value."""
    order = np.argsort(values)
    ordered = values[order]
    new = np.zeros(len(values), np.int64)
    np.not_equal(ordered[1:], ordered[:-1], out=new[1:], casting="unsafe")
    ranks = np.empty(len(values), np.int64)
    ranks[order] = np.cumsum(new)
    return ranks


def _in_order(gaps: np.ndarray, symbols: np.ndarray, row: np.ndarray, exists: np.ndarray) -> np.ndarray:
    """Rank of every new suffix among the new ones (column by string; -1 where a string has ended).

    A suffix goes by its gap between the old ones, then by its first symbol, then by the
    suffix that follows. The one after the first new column is old: it has a place, not a gap.
    """
    known = np.zeros((len(gaps) + 1, len(row)), np.int64)
    known[0] = (2 * row + 1) << 8
    known[1:] = (2 * gaps << 8) + symbols
    there = np.concatenate([np.ones((1, len(row)), bool), exists])
    ranks = np.full(known.shape, -1)
    ranks[there] = _ranks(known[there])
    reach, total = 1, np.count_nonzero(there)
    while reach <= len(gaps) and ranks.max() + 1 < total:
        both = ranks * total
        both[reach:] += ranks[:-reach]
        ranks[there] = _ranks(both[there])
        reach *= 2
    ranks = ranks[1:]
    ranks[exists] = _ranks(ranks[exists])
    return ranks


def _begin_alike(data: np.ndarray, a: np.ndarray, b: np.ndarray, depth: int) -> np.ndarray:
    """Whether the ``depth`` bytes from ``a`` on equal those from ``b`` on."""
    padded = np.append(data, np.zeros(WORD, np.uint8))
    words = np.ndarray(len(data) + 1, np.dtype("<u8"), padded, strides=(1,)).copy()
    if depth < WORD:
        words <<= np.uint64(8 * (WORD - depth))
    alike = np.arange(len(a))
    for k in [*range(0, depth - WORD, WORD), max(depth - WORD, 0)]:
        alike = alike[words[a[alike] + k] == words[b[alike] + k]]
    found = np.zeros(len(a), bool)
    found[alike] = True
    return found


def shared_starts(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray, depth: int) -> np.ndarray:
    """Mark the places of ``data`` where a string of ``depth`` bytes begins that also begins elsewhere.

    ``data`` holds the strings at ``starts``; matches stay inside strings. Bytes must
    be below 255, as in UTF-8.
    """
    count, last = len(starts), starts + lengths
    marked = np.zeros(len(data), bool)
    if not count or lengths.max() < depth:
        return marked
    symbol = lambda at, live: np.where(live, data[np.maximum(at, 0)].astype(np.int64) + 1, 0)
    kind, bits = (np.uint32, 24) if count + len(data) < 1 << 24 else (np.uint64, 40)
    keyed = lambda symbols, places: (symbols.astype(kind) << kind(bits)) + places.astype(kind)
    # Where each row's suffix begins in ``data``; empty suffixes come first.
    begins = last.copy()
    with tempfile.TemporaryFile(buffering=0) as file:
        file.write(symbol(last - 1, lengths > 0).astype(np.uint8))
        row, strings = np.flatnonzero(lengths > 0), np.flatnonzero(lengths > 0)
        for done in range(0, int(lengths.max()), COLUMNS):
            transform = np.frombuffer(os.pread(file.fileno(), len(begins), 0), np.uint8)
            # The suffixes that these rows lead to are there already.
            settled = transform.copy()
            settled[row] = 0
            places = np.flatnonzero(settled)
            keys = np.sort(keyed(settled[places], places))

            at = last[strings] - np.arange(done + 1, done + COLUMNS + 1)[:, None]
            exists = at >= starts[strings]
            symbols = symbol(at, exists)
            gaps, before = np.empty(at.shape, np.int64), row
            for k in range(COLUMNS):
                gaps[k] = before = count + np.searchsorted(keys, keyed(symbols[k], before))
            new = gaps + _in_order(gaps, symbols, row, exists)

            size = len(transform) + np.count_nonzero(exists)
            old, grown, grown_begins = np.ones(size, bool), np.empty(size, np.uint8), np.empty(size, np.int64)
            old[new[exists]] = False
            grown[old], grown_begins[old] = transform, begins
            grown[new[exists]] = symbol(at - 1, at > starts[strings])[exists]
            grown_begins[new[exists]] = at[exists]
            file.seek(0)
            file.write(grown)
            begins = grown_begins
            live = at[-1] > starts[strings]
            row, strings = new[-1][live], strings[live]

    edges, long = np.zeros(len(data) + 1, np.int64), lengths >= depth
    np.add.at(edges, starts[long], 1)
    np.add.at(edges, last[long] - depth + 1, -1)
    begins = begins[count:]
    begins = begins[np.cumsum(edges)[begins] > 0]
    alike = _begin_alike(data, begins[:-1], begins[1:], depth)
    marked[begins[:-1][alike]] = True
    marked[begins[1:][alike]] = True
    return marked
