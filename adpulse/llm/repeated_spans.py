"""Removal of byte strings that occur more than once in a corpus.

Every window of ``SPAN`` bytes is filed under its smallest 24-byte hash, so equal
windows meet wherever they stand. Neighbouring windows with one such anchor travel
as one segment. Segments that occur as a whole elsewhere need no comparison, nor do
those whose bytes around the anchor occur once. Each of the others is compared with one
other segment for every window that it seems to share, through a collection index of
their suffixes. So a line that is the anchor of any number of segments never brings
them together.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from adpulse.llm.collection_index import shared_starts
from adpulse.llm.textarrays import byte_sums, span_hashes, text_blocks
from adpulse.session import staged

SPAN = 200
GRAM = 24
#: Most windows in a segment; only text that repeats itself reaches it.
LONGEST = SPAN
#: Places of the anchor in a window that are told apart together.
PLACES = 16
#: Segments whose hashes are computed at once.
SEGMENTS = 5000
#: Pairs of segments that one index holds.
PAIRS = 5000


def _grams(data: np.ndarray) -> np.ndarray:
    """Hash of the ``GRAM`` bytes from every place on."""
    sums, down = byte_sums(data)
    grams = (sums[GRAM:] - sums[:-GRAM]) * down[:len(data) - GRAM + 1]
    grams ^= grams >> np.uint64(31)
    grams *= np.uint64(0x9FB21C651E98DF25)
    return grams


def _segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """First window, number of windows and anchor of every segment of a text block.

    The last array marks segments that hold their anchor twice, and so may repeat
    a window themselves.
    """
    if len(data) < SPAN:
        return (np.zeros(0, np.int64),) * 2 + (np.zeros(0, np.uint64), np.zeros(0, bool))
    grams = _grams(data)
    every, width, reach = grams, SPAN - GRAM + 1, 1
    while 2 * reach <= width:
        grams = np.minimum(grams[:-reach], grams[reach:])
        reach *= 2
    anchors = np.minimum(grams[:len(grams) - width + reach], grams[width - reach:])

    new = np.ones(len(anchors) + 1, bool)
    np.not_equal(anchors[1:], anchors[:-1], out=new[1:-1])
    new[offsets[(offsets > 0) & (offsets < len(anchors))]] = True
    # Windows that would cross into the next text start no segment.
    new[np.maximum(offsets[1:-1] - SPAN + 1, 0)[offsets[1:-1] - SPAN + 1 < len(anchors)]] = True
    whole = np.ones(len(anchors), bool)
    tails = offsets[1:-1, None] - np.arange(SPAN - 1, 0, -1)
    tails = tails[(tails >= 0) & (tails < len(anchors))]
    whole[tails] = False
    first = np.flatnonzero(new)
    lengths, first = np.diff(first), first[:-1]
    pieces = -(-lengths // LONGEST)
    inside = np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces)
    starts = np.repeat(first, pieces) + inside * LONGEST
    lengths = np.minimum(np.repeat(lengths, pieces) - inside * LONGEST, LONGEST)
    kept = whole[starts]
    starts, lengths = starts[kept], lengths[kept]
    anchors, covered = anchors[starts], lengths + width - 1
    before = np.cumsum(covered) - covered
    inside = np.arange(covered.sum()) + np.repeat(starts - before, covered)
    found = every[inside] == np.repeat(anchors, covered)
    twice = np.add.reduceat(found, before, dtype=np.int64) > 1 if len(before) else found
    return starts, lengths, anchors, twice


def _filed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for block in text_blocks(batch.column("text")):
            first, windows, anchors, twice = _segments(block.data, block.offsets)
            contents = span_hashes(block.data, first, first + windows + SPAN - 1)
            text = np.searchsorted(block.offsets, first, "right") - 1
            rows = batch.select(["id", "text_hash"]).take(pa.array(block.first + text))
            yield pa.RecordBatch.from_arrays(
                [*rows.columns, pa.array((first - block.offsets[text]).astype(np.int32)),
                 pa.array(windows.astype(np.int32)), pa.array(anchors.view(np.int64)),
                 pa.array(contents.view(np.int64)), pa.array(twice)],
                ["id", "text_hash", "start", "windows", "anchor", "content", "twice"])


def _segment_bytes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row per wanted segment, with its bytes."""
    for batch in batches:
        wanted = batch.column("wanted")
        text = pc.list_parent_indices(wanted).to_numpy()
        fields = wanted.flatten()
        start, windows = (fields.field(k).to_numpy() for k in ("start", "windows"))
        column = batch.column("text")
        offsets = np.frombuffer(column.buffers()[1], np.int32)[column.offset:]
        data, at = memoryview(column.buffers()[2] or b""), offsets[text] + start
        cut = [bytes(data[a:b]) for a, b in zip(at.tolist(), (at + windows + SPAN - 1).tolist(), strict=True)]
        rows = batch.select(["id", "text_hash"]).take(pa.array(text))
        yield pa.RecordBatch.from_arrays(
            [*(fields.field(k) for k in ("anchor", "content")), *rows.columns, fields.field("start"),
             fields.field("once"), pa.array(cut, pa.binary())],
            ["anchor", "content", "id", "text_hash", "start", "once", "bytes"])


def _bytes_of(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """All segments' bytes, and where each begins in them."""
    strings = table.column("bytes").combine_chunks()
    offsets = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset:strings.offset + len(strings) + 1]
    return np.frombuffer(strings.buffers()[2], np.uint8)[offsets[0]:offsets[-1]], (offsets - offsets[0]).astype(np.int64)


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Windows of each segment in blocks (low to high) that have their first anchor at neighbouring places.

    Equal windows have their first anchor at the same place. All windows with it at one
    of ``PLACES`` neighbouring places hold the same bytes around it, so the hash ``around``
    occurs twice if such a window does. ``whole`` is the hash of all bytes of the block.
    """
    for batch in batches:
        for k in range(0, len(batch), SEGMENTS):
            part = pa.Table.from_batches([batch.slice(k, SEGMENTS)])
            data, offsets = _bytes_of(part)
            starts, windows = offsets[:-1], np.diff(offsets) - SPAN + 1
            grams, segment = _grams(data), np.repeat(np.arange(len(starts)), np.diff(offsets))
            anchors = part.column("anchor").to_numpy().view(np.uint64)
            at = np.flatnonzero(grams == anchors[segment[:len(grams)]])
            at = at[at + GRAM <= offsets[segment[at] + 1]]
            segment = segment[at]
            inside = at - starts[segment]
            after = np.zeros(len(at), np.int64)
            after[1:] = np.where(segment[1:] == segment[:-1], inside[:-1] + 1, 0)
            low = np.maximum(after, inside - (SPAN - GRAM))
            high = np.minimum(inside, windows[segment] - 1)
            some = low <= high
            at, segment, inside, low, high = (x[some] for x in (at, segment, inside, low, high))

            nearest = (inside - high) // PLACES
            count = (inside - low) // PLACES - nearest + 1
            i = np.repeat(np.arange(len(at)), count)
            place = (nearest[i] + np.arange(len(i)) - np.repeat(np.cumsum(count) - count, count)) * PLACES
            last = np.minimum(place + PLACES - 1, SPAN - GRAM)
            around = span_hashes(data, at[i] - place, at[i] - last + SPAN) ^ place.astype(np.uint64)
            low, high = np.maximum(low[i], inside[i] - last), np.minimum(high[i], inside[i] - place)
            whole = span_hashes(data, starts[segment[i]] + low, starts[segment[i]] + high + SPAN)
            rows = part.select(["content", "once"]).take(pa.array(segment[i])).combine_chunks()
            yield pa.RecordBatch.from_arrays(
                [pa.array(around.view(np.int64)), pa.array(whole.view(np.int64)),
                 *(c.combine_chunks() for c in rows.columns), pa.array(low.astype(np.int16)), pa.array(high.astype(np.int16))],
                ["around", "whole", "content", "once", "low", "high"])


def _shared_runs(table: pa.Table) -> pa.RecordBatch:
    """Runs of shared windows in the segments marked ``once``."""
    data, offsets = _bytes_of(table)
    starts, lengths = offsets[:-1], np.diff(offsets)
    edges = np.diff(shared_starts(data, starts, lengths, SPAN).astype(np.int8), prepend=0, append=0)
    begin, end = np.flatnonzero(edges == 1), np.flatnonzero(edges == -1)
    row = np.searchsorted(starts, begin, "right") - 1
    once = table.column("once").to_numpy()[row]
    begin, end, row = begin[once], end[once], row[once]
    place = table.column("start").to_numpy()[row] - starts[row]
    found = table.select(["id", "text_hash"]).take(pa.array(row)).combine_chunks()
    return pa.RecordBatch.from_arrays(
        [*(c.combine_chunks() for c in found.columns), pa.array((begin + place).astype(np.int32)),
         pa.array((end + place + SPAN - 1).astype(np.int32))], ["id", "text_hash", "start", "end"])


def _windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Hash of every window in the given blocks of each segment; ``open`` as in its block."""
    for batch in batches:
        for k in range(0, len(batch), SEGMENTS):
            part = pa.Table.from_batches([batch.slice(k, SEGMENTS)])
            data, offsets = _bytes_of(part)
            blocks = part.column("blocks").combine_chunks()
            segment, fields = pc.list_parent_indices(blocks).to_numpy(), blocks.flatten()
            low, high = (fields.field(f).to_numpy().astype(np.int64) for f in ("low", "high"))
            count = high - low + 1
            block = np.repeat(np.arange(len(count)), count)
            first = np.arange(len(block)) + (offsets[segment] + low - np.cumsum(count) + count)[block]
            yield pa.RecordBatch.from_arrays(
                [pa.array(span_hashes(data, first, first + SPAN).view(np.int64)),
                 part.column("content").combine_chunks().take(pa.array(segment[block])),
                 fields.field("open").take(pa.array(block))], ["window", "content", "open"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs of windows that the segments of many pairs share with one another."""
    names = ["content", "id", "text_hash", "start", "once", "bytes"]
    for batch in batches:
        for k in range(0, len(batch), PAIRS):
            part = pa.Table.from_batches([batch.slice(k, PAIRS)])
            both = pa.concat_tables(
                [pa.table([pc.struct_field(part.column(side), n) for n in names], names) for side in ("one", "other")])
            # A segment in several pairs must not count as its own repetition.
            _, first = np.unique(both.column("content").to_numpy(), return_index=True)
            yield _shared_runs(both.take(pa.array(first)))


def _partly_shared(segments: DataFrame) -> DataFrame:
    """Spans that segments share without being equal, never bringing all segments of an anchor together.

    Any two segments with one window prove it repeated, so every segment is compared
    with the first that has the window, and the first with the last. Blocks of windows
    that occur as a whole are looked up as one. Windows of the others are looked up one by
    one, among those of all different blocks with the same bytes around the anchor.
    """
    blocks = staged(segments.mapInArrow(
        _blocks, "around long, whole long, content long, once boolean, low short, high short"), "blocks")
    different = staged(blocks.groupBy("around", "whole").agg(
        F.count("*").alias("n"), F.max("once").alias("once"), F.min(F.struct("content", "low", "high")).alias("first"),
        F.max("content").alias("last")), "different")
    is_open = F.expr("n = 1 and once")
    unsettled = different.groupBy("around").agg(F.count("*").alias("kinds"), F.max(is_open).alias("some")) \
        .where("kinds > 1 and some").select("around")
    looked_up = different.join(unsettled, "around").groupBy(F.col("first.content").alias("content")).agg(
        F.collect_list(F.struct("first.low", "first.high", is_open.alias("open"))).alias("blocks"))
    windows = staged(segments.select("content", "bytes").join(looked_up, "content").mapInArrow(
        _windows, "window long, content long, open boolean"), "windows")
    seen = windows.groupBy("window").agg(
        F.count("*").alias("n"), F.min("content").alias("first"), F.max("content").alias("last"),
        F.max("open").alias("open")).where("n > 1 and open").select("window", "first", "last")
    repeated = different.where("n > 1 and once").select("around", "whole", F.col("first.content").alias("first"), "last")
    pair = (F.col("first").alias("one"), F.expr("if(content = first, last, content)").alias("other"))
    pairs = staged(blocks.where("once").join(repeated, ["around", "whole"]).select(*pair).union(
        windows.where("open").join(seen, "window").select(*pair)).distinct(), "pairs", done=[blocks, different, windows])
    row = F.struct("content", "id", "text_hash", "start", "once", "bytes")
    one, other = (segments.select(F.col("content").alias(side), row.alias(f"{side}_row")) for side in ("one", "other"))
    # Joined by the first segment last, so that pairs with the same one mostly share an index.
    return pairs.join(other, "other").join(one, "one") \
        .select(F.col("one_row").alias("one"), F.col("other_row").alias("other")) \
        .mapInArrow(_compared, "id long, text_hash long, start int, end int")


def _keyed(docs: DataFrame) -> DataFrame:
    """Rows with their text and a key that only rows of equal text share."""
    text = F.coalesce("text", F.lit(""))
    return docs.withColumns({"text": text, "id": F.coalesce(F.col("doc_id").cast("long"), F.lit(0)),
                             "text_hash": F.xxhash64(text)})


def repeated_spans(docs: DataFrame) -> DataFrame:
    """id, text_hash and spans (start, end in bytes, possibly overlapping) of all repeated strings."""
    texts = _keyed(docs).select("id", "text_hash", "text")
    filed = staged(texts.mapInArrow(
        _filed, "id long, text_hash long, start int, windows int, anchor long, content long, twice boolean"),
        "segments")
    anchors = filed.groupBy("anchor").agg(
        F.count("*").alias("n"), F.max("twice").alias("twice"),
        (F.min("content") == F.max("content")).alias("alike")) \
        .where("n > 1 or twice").withColumn("alike", F.expr("alike and n > 1"))
    shared = staged(filed.join(anchors.select("anchor", "alike"), "anchor"), "shared", done=[filed])
    contents = staged(shared.where("not alike").groupBy("anchor", "content").agg(
        F.count("*").alias("n"), F.min(F.struct("id", "text_hash", "start", "windows")).alias("at")), "contents")
    span = ("id", "text_hash", "start", (F.col("start") + F.col("windows") + (SPAN - 1)).alias("end"))
    whole = shared.where("alike").select(*span).union(
        shared.where("not alike").join(contents.where("n > 1").select("anchor", "content"), ["anchor", "content"])
        .select(*span))

    wanted = contents.groupBy("at.id", "at.text_hash").agg(F.collect_list(F.struct(
        "at.start", "at.windows", "anchor", "content", (F.col("n") == 1).alias("once"))).alias("wanted"))
    cut = staged(texts.join(wanted, ["id", "text_hash"]).select("id", "text_hash", "text", "wanted").mapInArrow(
        _segment_bytes, "anchor long, content long, id long, text_hash long, start int, once boolean, bytes binary"), "cut")
    whole = staged(whole, "whole", done=[shared, contents])
    return staged(whole.union(_partly_shared(cut)), "spans").groupBy("id", "text_hash").agg(
        F.collect_list(F.struct("start", "end")).alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True):
            data = text.encode()
            size, kept, removed, runs, at = len(data), [], 0, 0, 0
            for start, end in sorted((s["start"], s["end"]) for s in spans or ()):
                if start > at or not runs:
                    kept.append(data[at:start])
                    runs, at = runs + 1, start
                removed += max(0, end - at)
                at = max(at, end)
            data = b"".join([*kept, data[at:]])
            rows.append((size, removed, runs, hashlib.sha256(data).hexdigest(), data.decode("utf-8", "ignore")))
        columns = list(zip(*rows, strict=True)) or [()] * 5
        kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string(), pa.string())
        yield pa.RecordBatch.from_arrays(
            [batch.column("row"), *(pa.array(c, t) for c, t in zip(columns, kinds, strict=True))],
            ["row", "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept_text"])


def cut_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte covered by a ``SPAN``-byte string that also starts elsewhere in ``docs``.

    All occurrences go, the first too. Strings are compared on the UTF-8 bytes of the
    input, never across documents; overlapping occurrences count. Returns row (the
    other columns of ``docs`` as a struct), n_bytes, n_removed, n_spans (maximal removed
    runs), kept_sha256 (of the remaining bytes) and kept_text (the same as text;
    characters cut in two are dropped).

    Null texts count as empty. Texts shorter than ``SPAN`` bytes stay whole. Repeated
    rows are occurrences of one another, so their longer texts go.
    """
    row = F.struct(*(c for c in docs.columns if c != "text")).alias("row")
    rows = _keyed(docs.select(row, "doc_id", "text")).join(repeated_spans(docs), ["id", "text_hash"], "left") \
        .select("row", "text", "spans")
    schema = rows.select("row").schema
    for name in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(name, "long")
    return rows.mapInArrow(_cut, schema.add("kept_sha256", "string").add("kept_text", "string"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated strings cut from text, and n_chars brought up to date where it is a column.

    Documents of which nothing is left are dropped, unless they were empty before.
    """
    cut = cut_repeats(docs).where("n_removed = 0 or trim(kept_text) != ''")
    fresh = {"text": F.col("kept_text"), "n_chars": F.char_length("kept_text").cast("long")}
    return cut.select(*(fresh[c].alias(c) if c in fresh else F.col("row").getField(c).alias(c) for c in docs.columns))
