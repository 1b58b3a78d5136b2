"""Shards of near-equal bytes through fixed virtual slots and a stored slot map.

A record's slot never changes. The slots' bytes decide which shard each slot goes
to; that map is small, stored in numbered versions, and edited slot by slot when
the shards drift apart or their number changes.
"""

from __future__ import annotations

import heapq

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from adpulse.session import staged, work_dir

SLOTS = 8192
MAP_SCHEMA = "virtual_slot int, shard int"


def slotted(docs: DataFrame, slots: int = SLOTS) -> DataFrame:
    """doc_id, size (UTF-8 bytes of the text plus 8), text_crc32 and virtual_slot of every row."""
    text = F.coalesce(F.col("text"), F.lit(""))
    return docs.select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + F.lit(8)).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        F.pmod(F.xxhash64("doc_id", "text"), F.lit(slots)).cast("int").alias("virtual_slot"))


def edited_map(sizes: dict[int, int], shards: int, current: dict[int, int] | None = None,
               tolerance: float = 0.005) -> dict[int, int]:
    """Slot-to-shard map with shards of near-equal bytes.

    New slots go, largest first, to the lightest shard. Slots of a ``current`` map
    stay where they are unless their shard is gone or holds more than its share
    plus ``tolerance``; then its largest slots that fit the excess move.
    """
    share = sum(sizes.values()) / shards
    placed = {s: k for s, k in (current or {}).items() if k < shards and s in sizes}
    load = [0] * shards
    for slot, shard in placed.items():
        load[shard] += sizes[slot]
    for slot in sorted(placed, key=lambda s: (-sizes[s], s)):
        if load[placed[slot]] - sizes[slot] >= share * (1 - tolerance) and load[placed[slot]] > share * (1 + tolerance):
            load[placed[slot]] -= sizes[slot]
            del placed[slot]
    lightest = [(n, k) for k, n in enumerate(load)]
    heapq.heapify(lightest)
    for slot in sorted(sizes.keys() - placed.keys(), key=lambda s: (-sizes[s], s)):
        n, shard = heapq.heappop(lightest)
        placed[slot] = shard
        heapq.heappush(lightest, (n + sizes[slot], shard))
    return placed


def store_map(spark: SparkSession, slot_map: dict[int, int], path: str, version: int) -> None:
    """Write one version of a slot map; a version is never changed."""
    spark.createDataFrame(sorted(slot_map.items()), MAP_SCHEMA).coalesce(1) \
        .write.parquet(f"{path}/version={version}")


def load_map(spark: SparkSession, path: str, version: int) -> DataFrame:
    return spark.read.schema(MAP_SCHEMA).parquet(f"{path}/version={version}")


def sharded(docs: DataFrame, shards: int, map_path: str | None = None, version: int = 1,
            slots: int = SLOTS) -> DataFrame:
    """Place every row of ``docs`` (doc_id, text) in one of ``shards`` shards of near-equal bytes.

    Stores the map as ``version`` below ``map_path``, edited from the version before
    where there is one (``version`` > 1). Returns doc_id, size, text_crc32, shard,
    slot (the row's place in its shard, from 0 without gaps) and virtual_slot.

    Null texts count as empty. Rows with equal ids and texts share a virtual slot and
    take places of their own. An empty table gives no rows.
    """
    spark = docs.sparkSession
    map_path = map_path or work_dir(spark, "slot-map")
    rows = staged(slotted(docs, slots), "slotted")
    totals = {r.virtual_slot: (r.bytes, r.rows) for r in rows.groupBy("virtual_slot").agg(
        F.sum("size").alias("bytes"), F.count("*").alias("rows")).collect()}
    current = {r.virtual_slot: r.shard for r in load_map(spark, map_path, version - 1).collect()} \
        if version > 1 else None
    slot_map = edited_map({s: b for s, (b, _) in totals.items()}, shards, current)
    store_map(spark, slot_map, map_path, version)

    filled, starts = [0] * shards, []
    for slot, shard in sorted(slot_map.items()):
        starts.append((slot, shard, filled[shard]))
        filled[shard] += totals[slot][1]
    places = spark.createDataFrame(starts, "virtual_slot int, shard int, start long")
    inside = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32"))
    return rows.join(F.broadcast(places), "virtual_slot").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("start") + inside - 1).alias("slot"), "virtual_slot")
