"""Remove long strings that stand earlier in the corpus, byte for byte.

A repeat is a string of 100 bytes.  Each one is filed under the anchor that its
own bytes choose: the 32 bytes in it with the smallest hash.  Neighbouring
strings with one anchor form a run, so a text has one run for about 35 bytes,
and equal strings always meet under one anchor.  Runs with equal bytes are
settled by their hashes.  Where runs with one anchor differ, their texts are
sorted in shards and the shards' Burrows-Wheeler transforms are merged; the
repeated intervals of the merged order are the strings that they share.  Runs of
an anchor that is too common for one task are first filed under more of the bytes
around it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType

from budgetmart.llm.batches import PAD, bounded, extended, stage, text_bytes, unused
from budgetmart.llm.blocked_filter import split_listed
from budgetmart.llm.words import mix
from budgetmart.operators.joins import number_in_order
from budgetmart.sources.tables import table_path

LENGTH, ANCHOR = 100, 32
#: Bytes of context that one step of a merge adds; the first step adds the rest of ``LENGTH``.
STEP = 8
#: A merge takes about 175 times the bytes that it sorts.
SHARD_BYTES, MERGED_BYTES = 1 << 17, 1 << 19
RUNS = "doc_id long, start int, strings int, anchor long, content long, again boolean"


def find_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Text number, first string, number of strings, anchor hash, hash of the bytes and anchor's place of each run."""
    size = len(data) - PAD
    if size < LENGTH:
        return tuple(np.zeros(0, kind) for kind in (np.int64, np.int64, np.int64, np.uint64, np.uint64, np.int64))
    lanes = mix(np.ndarray((size + 1,), "<u8", data, strides=(1,)))
    count = size - ANCHOR + 1
    grams = mix(sum(lanes[8 * k:8 * k + count] * np.uint64(2 * k + 1) for k in range(ANCHOR // 8)))
    place = np.uint64((1 << 32) - 1)
    least, span, width = (grams & ~place) | np.arange(count, dtype=np.uint64), 1, LENGTH - ANCHOR + 1
    while 2 * span <= width:
        least, span = np.minimum(least[:-span], least[span:]), 2 * span
    least = np.minimum(least[:len(least) - (width - span)], least[width - span:])
    anchor = (least & place).astype(np.int64)

    long = np.diff(offsets) >= LENGTH
    begins, stops = offsets[:-1][long], offsets[1:][long] - LENGTH + 1
    change = np.zeros(len(anchor) + 1, np.int8)
    change[begins] += 1
    np.add.at(change, stops, -1)
    inside = np.cumsum(change[:-1]) > 0
    first = inside.copy()
    first[1:] &= anchor[1:] != anchor[:-1]
    first[begins] = True
    start = np.flatnonzero(first)
    text = np.searchsorted(offsets, start, side="right") - 1
    end = np.minimum(np.append(start[1:], len(anchor)), offsets[text + 1] - LENGTH + 1)
    last = end - 1 + LENGTH - ANCHOR
    content = mix(grams[start] + (end - start).astype(np.uint64))
    for k in range(ANCHOR, 2 * LENGTH - ANCHOR, ANCHOR):
        content = mix(content * np.uint64(3) ^ grams[np.minimum(start + k, last)])
    return text, start - offsets[text], end - start, grams[anchor[start]], content, anchor[start] - offsets[text]


def document_runs(docs: DataFrame) -> DataFrame:
    """All runs of ``docs`` (doc_id, text); ``again``: the same text has an equal run before it."""

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", 1 << 18):
            text, start, strings, anchor, content, _ = find_runs(*text_bytes(batch.column("text")))
            key = mix(content + text.astype(np.uint64))
            again = np.ones(len(text), bool)
            again[np.unique(key, return_index=True)[1]] = False
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(text)), pa.array(start, pa.int32()), pa.array(strings, pa.int32()),
                 pa.array(anchor.view(np.int64)), pa.array(content.view(np.int64)), pa.array(again)],
                ["doc_id", "start", "strings", "anchor", "content", "again"])

    return docs.mapInArrow(runs, RUNS)


def stable_order(keys: np.ndarray) -> np.ndarray:
    """Positions that sort ``keys`` (not negative), in their present order where equal."""
    bits = np.uint64(max(1, len(keys)).bit_length())
    if len(keys) and int(keys.max()) >> (64 - int(bits)):
        return np.argsort(keys, kind="stable")
    # Sorting whole numbers that end in their position is several times quicker than argsort.
    packed = keys.astype(np.uint64) << bits | np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    return (packed & ((np.uint64(1) << bits) - np.uint64(1))).astype(np.int64)


def shard_order(symbols: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Positions of a shard sorted by the ``LENGTH`` bytes from each.

    ``symbols`` ranks the ``STEP`` bytes from each position, and ``after[k]`` is
    the position behind those from k.
    """
    rank, hop, reach = symbols.astype(np.int64), after, STEP
    order = np.zeros(0, np.int64)
    while reach < LENGTH:
        keys = rank * (int(rank.max()) + 1) + rank[hop]
        order = stable_order(keys)
        ordered = keys[order]
        rank[order] = np.cumsum(np.concatenate([[0], ordered[1:] != ordered[:-1]]))
        hop, reach = hop[hop], 2 * reach
    return order


def merge_transforms(before: list[np.ndarray], first: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Merge the sorted suffixes of shards without comparing them.

    ``before`` holds each shard's transform: for each suffix, in the shard's
    order, the symbol of the ``STEP`` bytes before it.  ``first`` holds the same
    for the shorter first step.  Each step interleaves the shards by one more
    symbol: a stable sort of the symbols in the present order puts the suffixes
    that begin with them in the next order.  Returns the shard of each suffix in
    merged order, and where its common prefix with its neighbour is shorter than
    ``LENGTH``.
    """
    sizes = [len(symbols) for symbols in before]
    shard = np.repeat(np.arange(len(sizes), dtype=np.uint16), sizes)
    block = np.zeros(len(shard), np.int32)
    for symbols in [np.concatenate(first)] + [np.concatenate(before)] * (LENGTH // STEP):
        symbol = np.empty(len(shard), np.int32)
        symbol[np.argsort(shard, kind="stable")] = symbols
        order = stable_order(symbol)
        shard, symbol, block = shard[order], symbol[order], block[order]
        new = np.concatenate([[True], (symbol[1:] != symbol[:-1]) | (block[1:] != block[:-1])])
        block = np.cumsum(new, dtype=np.int32)
    return shard, new


def shared_strings(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, position and interval of each string of ``LENGTH`` bytes in ``texts``; equal strings share an interval."""
    sizes = np.array([len(text) for text in texts]) + STEP
    data = np.frombuffer(b"".join(text + bytes(STEP) for text in texts) + bytes(PAD), np.uint8)
    begin = np.cumsum(sizes) - sizes
    owner = np.repeat(np.arange(len(texts)), sizes)
    place = np.arange(len(owner)) - begin[owner]
    # Texts are read in a circle, so that every suffix has bytes before it.
    ahead = lambda step: begin[owner] + (place + step) % sizes[owner]
    grams = np.ndarray((len(owner),), ">u8", data, strides=(1,)).astype(np.uint64)
    rest = LENGTH % STEP
    known, symbols = np.unique(grams, return_inverse=True)
    symbols = symbols.astype(np.int32)
    begins = known >> np.uint64(8 * (STEP - rest))
    short = np.cumsum(np.concatenate([[0], begins[1:] != begins[:-1]]), dtype=np.int32)[symbols]
    cuts = np.flatnonzero(np.diff(begin // SHARD_BYTES)) + 1
    edges = [0, *begin[cuts], len(owner)]
    orders, before, first = [], [], []
    after, back, back_rest = ahead(STEP), ahead(-STEP), ahead(-rest)
    for a, b in zip(edges, edges[1:], strict=False):
        order = shard_order(symbols[a:b], after[a:b] - a) + a
        orders.append(order)
        before.append(symbols[back[order]])
        first.append(short[back_rest[order]])
    shard, new = merge_transforms(before, first)
    merged = np.empty(len(owner), np.int64)
    merged[np.argsort(shard, kind="stable")] = np.concatenate(orders)
    interval = np.cumsum(new)
    whole = place[merged] + LENGTH <= sizes[owner[merged]] - STEP
    merged, interval = merged[whole], interval[whole]
    return owner[merged], place[merged], interval


def earlier_strings(rows: list[tuple[int, int, bytes]]) -> list[tuple[int, int, int]]:
    """Spans (doc_id, begin, end) of strings in ``rows`` (doc_id, start, bytes) that an earlier row or place has too."""
    rows = sorted(rows, key=lambda row: row[:2])
    owner, place, interval = shared_strings([text for _, _, text in rows])
    start = np.array([row[1] for row in rows])[owner] + place
    doc = np.unique([row[0] for row in rows], return_inverse=True)[1][owner]
    order = np.lexsort((start, doc, interval))
    later = np.concatenate([[False], interval[order][1:] == interval[order][:-1]])
    # A string that two overlapping runs of one text hold is one place, not a repeat.
    group = np.maximum.accumulate(np.where(later, 0, np.arange(len(order))))
    later &= (doc[order] != doc[order][group]) | (start[order] != start[order][group])
    found = order[later]
    found = found[np.lexsort((start[found], doc[found]))]
    if not len(found):
        return []
    breaks = np.flatnonzero((np.diff(doc[found]) != 0) | (np.diff(start[found]) > 1)) + 1
    ids = [row[0] for row in rows]
    return [(ids[owner[found[a]]], int(start[found[a]]), int(start[found[b - 1]]) + LENGTH)
            for a, b in zip([0, *breaks], [*breaks, len(found)], strict=True)]


def settle_differing(texts: DataFrame) -> DataFrame:
    """Spans of earlier strings among runs (anchor, doc_id, start, bytes) of the same anchor."""

    def settle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def merge(rows: list[tuple]) -> pa.RecordBatch:
            spans = list(zip(*earlier_strings(rows), strict=True)) or [(), (), ()]
            return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in spans], ["doc_id", "begin", "end"])

        # Whole groups are merged together up to the limit, which no group exceeds.
        held, group, size, own, last = [], [], 0, 0, None
        for batch in batches:
            for anchor, *row in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if anchor != last:
                    held += group
                    size, group, own, last = size + own, [], 0, anchor
                group.append(tuple(row))
                own += len(row[2])
                if held and size + own > MERGED_BYTES:
                    yield merge(held)
                    held, size = [], 0
        if held or group:
            yield merge(held + group)

    return (texts.select("anchor", "doc_id", "start", "bytes").repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(settle, "doc_id long, begin long, end long"))


def file_closer(runs: DataFrame, width: int, more: int) -> DataFrame:
    """Cut each run (anchor, doc_id, start, bytes, core) in two, each filed under ``more`` bytes next to its core.

    All strings of a run hold its core, the ``width`` bytes from ``core``.  Each
    also holds ``more`` bytes before it or, failing that, as many behind it, so
    every string goes to one part and equal strings still meet.
    """
    strings = F.length("bytes") - LENGTH + 1
    cut = F.greatest(F.lit(0), F.least(strings, F.col("core") - more + 1))
    part = lambda begin, size, side, at, core: F.struct(
        F.xxhash64("anchor", F.lit(side), F.substring("bytes", at + 1, F.lit(more))).alias("anchor"), "doc_id",
        (F.col("start") + begin).alias("start"), F.substring("bytes", begin + 1, size).alias("bytes"), core.cast("int").alias("core"))
    before = part(F.lit(0), cut + LENGTH - 1, 0, F.col("core") - more, F.col("core") - more)
    behind = part(cut, F.length("bytes") - cut, 1, F.col("core") + width, F.col("core") - cut)
    parts = F.filter(F.array(F.when(cut > 0, before), F.when(cut < strings, behind)), lambda x: x.isNotNull())
    return runs.select(F.inline(parts))


def spread_crowded(texts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Spans of earlier strings among runs (anchor, doc_id, start, bytes) of crowded anchors, and the runs left to settle.

    Runs are filed under ever more bytes until no group exceeds ``MERGED_BYTES``;
    at the latest under whole strings, where all runs of a group are equal.
    """

    def locate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "bytes", 1 << 18):
            core = find_runs(*text_bytes(batch.column("bytes")))[5]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(core, pa.int32())], [*batch.schema.names, "core"])

    runs = texts.mapInArrow(locate, "anchor long, doc_id long, start long, bytes binary, core int")
    width, spans, left = ANCHOR, None, None
    while width < LENGTH:
        more = (LENGTH - width + 1) // 2
        runs = stage(file_closer(runs, width, more).withColumn("content", F.xxhash64("bytes")), "crowded")
        width += more
        place = F.struct("doc_id", "start")
        firsts = runs.groupBy("anchor", "content").agg(F.min(place).alias("first"))
        runs = stage(runs.join(firsts, ["anchor", "content"]).withColumn("later", place != F.col("first"))
                     .drop("first", "content"), "crowded")
        later = runs.where("later").select("doc_id", F.col("start").alias("begin"), (F.col("start") + F.length("bytes")).alias("end"))
        runs = runs.where("not later").drop("later")
        groups = runs.groupBy("anchor").agg(F.count(F.lit(1)).alias("n"), F.sum(F.length("bytes")).alias("size")).where("n > 1")
        runs = stage(runs.join(groups.drop("n"), "anchor"), "crowded")
        small = runs.where(F.col("size") <= MERGED_BYTES).select("anchor", "doc_id", "start", "bytes")
        spans, left = (later, small) if spans is None else (spans.union(later), left.union(small))
        runs = runs.where(F.col("size") > MERGED_BYTES).drop("size")
        if runs.isEmpty():
            break
    return spans, left


def run_texts(docs: DataFrame, runs: DataFrame) -> DataFrame:
    """The bytes of ``runs`` (doc_id, anchor, start, strings)."""
    wanted = stage(runs.groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "strings")).alias("runs")), "wanted")
    near, _ = split_listed(docs, wanted, "doc_id")
    utf8 = F.col("text").cast("binary")
    return near.join(wanted, "doc_id").select("doc_id", utf8.alias("utf8"), F.inline("runs")).select(
        "anchor", "doc_id", F.col("start").cast("long").alias("start"),
        F.substring("utf8", F.col("start") + 1, F.col("strings") + LENGTH - 1).alias("bytes"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """For each of ``docs`` (unique doc_id, text) with repeats: the spans of bytes that stand earlier, as ``spans``."""
    runs = document_runs(docs)
    anchors = runs.groupBy("anchor").agg(
        F.count(F.lit(1)).alias("n"), F.min("content").alias("low"), F.max("content").alias("high"),
        F.min("doc_id").alias("owner")).where("n > 1")
    common = stage(runs.join(anchors.select("anchor", "owner", (F.col("low") == F.col("high")).alias("equal")), "anchor")
                   .where("not equal or again or doc_id > owner"), "runs")
    span = (F.col("start").cast("long").alias("begin"), (F.col("start") + F.col("strings") + LENGTH - 1).cast("long").alias("end"))
    equal = common.where("equal").select("doc_id", *span)
    differing = common.where("not equal")
    owners = differing.groupBy("anchor", "content").agg(F.min("doc_id").alias("first"))
    differing = stage(differing.drop("owner").join(owners, ["anchor", "content"]).withColumn(
        "later", F.col("again") | (F.col("doc_id") > F.col("first"))), "differing")
    later = differing.where("later").select("doc_id", *span)

    unsettled = differing.where("not later")
    crowded = stage(unsettled.groupBy("anchor").agg(F.sum(F.col("strings") + LENGTH - 1).alias("size"))
                    .where(F.col("size") > MERGED_BYTES).select("anchor"), "crowded")
    spans = equal.union(later)
    if crowded.isEmpty():
        texts = run_texts(docs, unsettled)
    else:
        found, left = spread_crowded(run_texts(docs, unsettled.join(crowded, "anchor", "left_semi")))
        spans, texts = spans.union(found), run_texts(docs, unsettled.join(crowded, "anchor", "left_anti")).union(left)
    spans = spans.union(settle_differing(texts))
    return spans.groupBy("doc_id").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Remove every byte of ``text`` inside a string of 100 bytes that also starts earlier.

    Earlier means in a row with a smaller doc_id, or before it in the same text;
    strings are judged on the texts as given.  Rows that share a doc_id, or have
    none, come in the order of their texts, nulls first.  Returns all columns of
    ``docs`` with ``kept`` (bytes, which may end inside a character), ``n_bytes``,
    ``n_removed`` and ``n_spans``; columns with these names are replaced.  Null
    counts as empty text.
    """
    docs = docs.drop("kept", "n_bytes", "n_removed", "n_spans", "spans")
    clash = docs.groupBy("doc_id").count().where("count > 1 or doc_id is null")
    numbered = not clash.isEmpty()
    if numbered:
        given_id = unused(docs, "given_id")
        docs = number_in_order(docs.withColumnRenamed("doc_id", given_id), [given_id, "text"], "doc_id").withColumn(
            "doc_id", F.col("doc_id").cast("long"))
    spans = stage(repeated_spans(docs.select("doc_id", F.col("text").cast("string").alias("text"))), "spans")
    none = F.expr("cast(null as array<struct<begin: bigint, end: bigint>>)")
    near, rest = split_listed(docs, spans, "doc_id")
    both = near.join(spans, "doc_id", "left")
    if rest is not None:
        both = both.unionByName(rest.withColumn("spans", none))
    names = both.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", 2 << 20):
            rows = [keep_rest((text or "").encode(), spans or []) for text, spans in zip(
                batch.column("text").to_pylist(), batch.column("spans").to_pylist(), strict=True)]
            kinds = (pa.binary(), pa.int64(), pa.int64(), pa.int64())
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in names if name != "spans"),
                 *(pa.array(column, kind) for column, kind in zip(zip(*rows, strict=True), kinds, strict=True))],
                [*(name for name in names if name != "spans"), "kept", "n_bytes", "n_removed", "n_spans"])

    out = both.mapInArrow(cut, extended(both.drop("spans").schema, kept=BinaryType(), n_bytes=LongType(),
                                        n_removed=LongType(), n_spans=LongType()))
    return out.drop("doc_id").withColumnRenamed(given_id, "doc_id") if numbered else out


def keep_rest(data: bytes, spans: list[dict]) -> tuple[bytes, int, int, int]:
    """What lies outside ``spans``, with the numbers of bytes, removed bytes and maximal removed runs."""
    parts, at, runs, upto = [], 0, 0, -1
    for begin, end in sorted((span["begin"], span["end"]) for span in spans):
        if begin > upto:
            runs += 1
            parts.append(data[at:begin])
        upto = at = max(upto, end)
    kept = b"".join([*parts, data[at:]])
    return kept, len(data), len(data) - len(kept), runs


def valid_text(kept: Column) -> Column:
    """``kept`` as text, without characters of which only a part was kept."""
    whole = F.regexp_replace(F.make_valid_utf8(kept.cast("string")), "\ufffd", "")
    return F.when(F.is_valid_utf8(kept.cast("string")), kept.cast("string")).otherwise(whole)


def remove_repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every document: how much of it stands earlier in the corpus, and a digest of the rest."""
    docs = spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text")
    return remove_repeats(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
