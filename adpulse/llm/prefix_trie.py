"""Prefix trie of conversations: which first turns they share, and what sharing them saves.

Every conversation becomes the path of its prefix digests from the root. Sorted paths
are cut into shards, so a very common first turn spreads over many of them. Within a
shard a minimal perfect hash gives each distinct prefix a slot in flat arrays, where
counts are added up and carried to the parents' slots, deepest first. Only prefixes of a
shard's first and last path can go on in other shards; a second table of the same kind
joins these.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.batches import as_batches, rows_of
from adpulse.llm.textarrays import mix
from adpulse.session import staged

WIDTH = 16
ROOT = bytes(WIDTH)
#: Bytes of paths in one shard; a single longer path makes a shard of its own.
SHARD_BYTES = 8 << 20

PATHS = pa.schema([("conv_id", pa.int64()), ("path", pa.binary()), ("sizes", pa.binary())])
PATHS_SQL = "conv_id long, path binary, sizes binary"
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_bytes"]
NODES_SQL = ("digest binary, parent binary, depth long, conv_id long, parent_conv_id long, size long, "
             + "".join(f"{c} long, " for c in COUNTS) + "ends_sha256 string, complete boolean")


class SlotTable:
    """Minimal perfect hash of distinct 128-bit digests.

    Each level hashes the digests that still collide into twice as many places; those
    alone in a place take the next free slots. The digests are kept by slot, so a lookup
    of one that is not in the table fails instead of returning another's slot.
    """

    def __init__(self, digests: np.ndarray):
        self.levels: list[tuple[np.ndarray, np.ndarray]] = []
        left, used = np.unique(digests).view("<u8").reshape(-1, 2), 0
        self.digests = np.zeros_like(left)
        while len(left):
            place = self._places(left, len(self.levels), 2 * len(left))
            alone = np.bincount(place, minlength=2 * len(left)) == 1
            slot = np.cumsum(alone) - 1 + used
            self.levels.append((alone, slot))
            found = alone[place]
            self.digests[slot[place[found]]] = left[found]
            used += int(found.sum())
            left = left[~found]

    def __len__(self) -> int:
        return len(self.digests)

    @staticmethod
    def _places(digests: np.ndarray, level: int, size: int) -> np.ndarray:
        seed = np.uint64((2 * level + 1) * 0x9E3779B97F4A7C15 % 2**64)
        return (mix(mix(digests[:, 0] ^ seed) + digests[:, 1]) % np.uint64(size)).astype(np.int64)

    def slots(self, digests: np.ndarray) -> np.ndarray:
        """Slot of each digest; raises KeyError when one is not in the table."""
        wanted = np.ascontiguousarray(digests).view("<u8").reshape(-1, 2)
        out, left = np.full(len(wanted), -1), np.arange(len(wanted))
        for level, (alone, slot) in enumerate(self.levels):
            place = self._places(wanted[left], level, len(alone))
            found = alone[place]
            out[left[found]] = slot[place[found]]
            left = left[~found]
        if len(left) or (self.digests[out] != wanted).any():
            raise KeyError("a digest is not in the table")
        return out


def _node_rows(records: dict, ends: pa.Array, ends_at: np.ndarray, unfinished: np.ndarray) -> pa.RecordBatch:
    """One row per distinct prefix of ``records``, with the counts of its whole subtree.

    ``records`` holds equally long arrays: digest, parent, depth, conv_id, size and the
    counts known so far. ``ends[i]`` belongs to record ``ends_at[i]``. Digests in
    ``unfinished`` have more records elsewhere: their counts stay partial and are not
    carried to their parents.
    """
    table = SlotTable(records["digest"])
    slot, n = table.slots(records["digest"]), len(table)
    node = {name: np.zeros(n, np.int64) for name in COUNTS}
    for name in COUNTS:
        np.add.at(node[name], slot, records[name])
    first = np.full(n, np.iinfo(np.int64).max)
    np.minimum.at(first, slot, records["conv_id"])
    depth, size, up = np.zeros((3, n), np.int64)
    depth[slot], size[slot] = records["depth"], records["size"]
    below = records["depth"] > 0
    up[slot[below]] = table.slots(records["parent"][below])
    complete = np.ones(n, bool)
    complete[table.slots(unfinished)] = False

    order = np.argsort(-depth, kind="stable")
    for at in np.split(order, np.flatnonzero(np.diff(depth[order])) + 1):
        at = at[complete[at]]
        node["n_leaves"][at] += node["n_children"][at] == 0
        node["saved_bytes"][at] += (node["n_convs"][at] - 1) * size[at]
        at = at[depth[at] > 0]
        np.add.at(node["n_children"], up[at], 1)
        for name in ("n_leaves", "saved_bytes"):
            np.add.at(node[name], up[at], node[name][at])

    end = np.full(n, -1)
    end[slot[ends_at]] = np.arange(len(ends_at))
    raw = pa.FixedSizeBinaryArray.from_buffers(pa.binary(WIDTH), n, [None, pa.py_buffer(table.digests.tobytes())])
    raw = raw.cast(pa.binary())
    return pa.RecordBatch.from_pydict({
        "digest": raw, "parent": raw.take(pa.array(up, mask=depth == 0)), "depth": depth, "conv_id": first,
        "parent_conv_id": pa.array(first[up], mask=(depth == 0) | ~complete[up]), "size": size, **node,
        "ends_sha256": ends.take(pa.array(end, mask=end < 0)), "complete": complete})


def _chained(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Paths of conversations whose turn digests arrive in order; a null digest adds no turn."""
    def paths():
        current, path, sizes = None, [ROOT], [0]
        for conv, digest, size in rows_of(batches):
            if conv != current:
                if current is not None:
                    yield current, b"".join(path), np.array(sizes, "<i8").tobytes()
                current, path, sizes = conv, [ROOT], [0]
            if digest is not None:
                path.append(hashlib.sha256(path[-1] + digest).digest()[:WIDTH])
                sizes.append(size)
        if current is not None:
            yield current, b"".join(path), np.array(sizes, "<i8").tobytes()

    return as_batches(paths(), PATHS, lambda row: 2 * len(row[1]))


def _shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Node rows of sorted paths, shard by shard; equal paths count as one with many members."""
    def distinct():
        held = None
        for conv, path, sizes in rows_of(batches):
            if held is None or path != held[0]:
                if held:
                    yield *held[:4], held[4].hexdigest()
                held = [path, sizes, conv, 1, hashlib.sha256(str(conv).encode())]
            else:
                held[3] += 1
                held[4].update(b",%d" % conv)
        if held:
            yield *held[:4], held[4].hexdigest()

    def nodes(rows):
        paths, sizes, convs, members, ends = zip(*rows, strict=True)
        lengths = np.array([len(p) // WIDTH for p in paths])
        digests = np.frombuffer(b"".join(paths), f"S{WIDTH}")
        last = np.cumsum(lengths) - 1
        zeros = np.zeros(len(digests), np.int64)
        records = {
            "digest": digests, "parent": np.roll(digests, 1), "size": np.frombuffer(b"".join(sizes), "<i8"),
            "depth": np.arange(len(digests)) - np.repeat(last - lengths + 1, lengths),
            "conv_id": np.repeat(convs, lengths), "n_convs": np.repeat(members, lengths),
            "n_children": zeros, "n_leaves": zeros, "saved_bytes": zeros}
        edges = np.concatenate([digests[:lengths[0]], digests[len(digests) - lengths[-1]:]])
        return _node_rows(records, pa.array(ends), last, edges)

    shard, size = [], 0
    for row in distinct():
        shard.append(row)
        size += len(row[0])
        if size >= SHARD_BYTES:
            yield nodes(shard)
            shard, size = [], 0
    if shard:
        yield nodes(shard)


def _joined(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Node rows of prefixes that several shards hold parts of."""
    parts = [b for b in batches if b.num_rows]
    if not parts:
        return
    table = pa.Table.from_batches(parts).combine_chunks()
    records = {name: table[name].to_numpy() for name in ["depth", "conv_id", "size", *COUNTS]}
    for name in ("digest", "parent"):
        records[name] = np.frombuffer(b"".join(d or ROOT for d in table[name].to_pylist()), f"S{WIDTH}")
    ends = table["ends_sha256"].combine_chunks()
    yield _node_rows(records, ends.drop_null(), np.flatnonzero(ends.is_valid()), np.zeros(0, f"S{WIDTH}"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """All distinct conversation beginnings of ``turns`` (conv_id, turn, role, text), one row each.

    Columns: digest (of the beginning), depth (its number of turns), conv_id (the smallest
    with this beginning), parent_conv_id (the same of the beginning without its last turn),
    n_convs (conversations with it), n_children (different next turns), n_leaves (different
    whole conversations that no other goes on from), saved_bytes (text that need not be
    stored again, summed over all beginnings that start with this one) and ends_sha256
    (of the comma-joined ids of the conversations that end here, in order).

    Turns are taken by number, null first, then by role and text digest. Null roles and
    texts count as empty. ``conversations`` (conv_id) adds conversations that may have no
    turn. Rows without a conv_id belong to no conversation. Without conversations there
    are no rows, not even the root. Further columns are ignored.
    """
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(":"), role, text), 256))
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), role.alias("role"), digest.alias("digest"),
                        F.octet_length(text).alias("size"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct(), allowMissingColumns=True)
    paths = rows.where("conv_id is not null").repartition("conv_id") \
        .sortWithinPartitions("conv_id", "turn", "role", "digest").select("conv_id", "digest", "size") \
        .mapInArrow(_chained, PATHS_SQL)
    parts = staged(paths.repartitionByRange("path").sortWithinPartitions("path", "conv_id")
                   .mapInArrow(_shards, NODES_SQL), "trie")
    whole = parts.where("complete")
    joined = staged(parts.where("not complete").repartition(1).mapInArrow(_joined, NODES_SQL), "trie")
    parents = joined.select(F.col("digest").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nodes = joined.unionByName(whole.where("parent_conv_id is not null")).unionByName(
        whole.where("parent_conv_id is null").drop("parent_conv_id").join(parents, "parent"))
    return nodes.select("digest", "depth", "conv_id", "parent_conv_id", *COUNTS,
                        F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256"))
