"""Arrow batches of a sorted partition regrouped so that no key is split."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa


def whole_keys(batches: Iterable[pa.RecordBatch], key: str, rows: int = 50_000,
               nbytes: int = 32 << 20) -> Iterator[pa.Table]:
    """Tables of whole key groups, from batches sorted by the integer column ``key``.

    A table closes at the first key boundary after ``rows`` rows or ``nbytes``
    bytes, so only a key that is larger than that itself makes a larger table.
    """
    held: list[pa.RecordBatch] = []
    size = count = 0
    for batch in batches:
        if not batch.num_rows:
            continue
        held.append(batch)
        size, count = size + batch.nbytes, count + batch.num_rows
        if count < rows and size < nbytes:
            continue
        keys = batch.column(key).to_numpy(zero_copy_only=False)
        cut = int(np.searchsorted(keys, keys[-1], "left"))
        if cut == 0 and (len(held) == 1 or held[-2].column(key)[-1].as_py() == keys[-1]):
            continue
        rest = batch.slice(cut)
        done = [*held[:-1], batch.slice(0, cut)] if cut else held[:-1]
        yield pa.Table.from_batches(done)
        held, size, count = [rest], rest.nbytes, rest.num_rows
    if held:
        yield pa.Table.from_batches(held)


def key_ranges(keys: np.ndarray) -> np.ndarray:
    """Start of every run of equal keys, and the end of the last."""
    if not len(keys):
        return np.zeros(1, np.int64)
    return np.concatenate([[0], np.flatnonzero(keys[1:] != keys[:-1]) + 1, [len(keys)]])


def rows_of(batches: Iterable[pa.RecordBatch], rows: int = 1000) -> Iterator[tuple]:
    """All rows as tuples, of which few are held as Python values at a time."""
    for batch in batches:
        for first in range(0, batch.num_rows, rows):
            yield from zip(*(column.to_pylist() for column in batch.slice(first, rows).columns), strict=True)


def as_batches(rows: Iterable[tuple], schema: pa.Schema, weight, limit: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Record batches of ``rows``, each closed when the weights of its rows reach ``limit``."""
    held, size = [], 0
    for row in rows:
        held.append(row)
        size += 64 + weight(row)
        if size >= limit:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema, strict=True)],
                                             schema=schema)
            held, size = [], 0
    if held:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*held), schema, strict=True)],
                                         schema=schema)
