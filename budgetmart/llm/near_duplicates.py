"""Groups of near-duplicate texts by weighted samples of their shingles.

A shingle is five consecutive words, weighted by how often it stands in the text
and by how few documents hold it.  Improved consistent weighted sampling draws
samples that two texts share as often as their weighted Jaccard similarity says,
and the least hashes of their shingles do the same for the plain similarity.
Weights alone would part the copies in a large group, whose shared shingles are
common just because the group is large; so either similarity may link two texts.

Texts that agree on a band of samples are compared in full with the one of them
that is most like the average text.  Those unlike it are then compared with all
others of the band that they aren't grouped with yet.  Links of at least 0.8 make
the groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetmart.llm.batches import bounded, stage
from budgetmart.llm.blocked_filter import drop_rows, split_listed, text_key
from budgetmart.llm.words import hash_spans, mix, shingle_hashes, split_words
from budgetmart.sources.tables import table_path

SHINGLE, SIMILARITY = 5, 0.8
BANDS, BAND_SAMPLES = 10, 3
#: Document frequencies are counted in so many bins.
BIN_BITS = 18
ID_BITS = 44
#: Texts of a crowded band are compared in cells of two such blocks, which takes about 25 times their size.
BLOCK_BYTES = 2 << 20
SIGNED = "doc_id long, text_key long, source long, node long, size int, central float, bands array<long>"


def text_shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Text number, 44-bit id and count of each distinct shingle, and a hash of each text's words.

    A text of one to four words is one shingle.  Texts without words have none,
    and their hash is that of their bytes.
    """
    words = split_words(column)
    size = np.diff(words.first)
    texts = len(column)
    at = np.arange(len(words.hash))
    text = np.repeat(np.arange(texts), size)
    whole = at + SHINGLE <= words.first[1:][text]
    full = shingle_hashes(np.concatenate([words.hash, np.zeros(SHINGLE - 1, np.uint64)]), SHINGLE)
    few = np.flatnonzero((size > 0) & (size < SHINGLE))
    # The order of all words: each word's hash with its place.
    place = (at - words.first[text]).astype(np.uint64)
    ordered = mix(words.hash + place * np.uint64(0x9E3779B97F4A7C15))
    sums = np.concatenate([[np.uint64(0)], np.cumsum(ordered)])
    node = mix(sums[words.first[1:]] - sums[words.first[:-1]] + size.astype(np.uint64))
    for row in np.flatnonzero(size == 0):
        data = (column[int(row)].as_py() or "").encode()
        buffer = np.frombuffer(data + bytes(8), np.uint8)
        node[row] = hash_spans(buffer, np.array([0]), np.array([len(data)]))[0]
    keys = np.concatenate([
        text[whole].astype(np.uint64) << np.uint64(ID_BITS) | full[at[whole]] >> np.uint64(64 - ID_BITS),
        few.astype(np.uint64) << np.uint64(ID_BITS) | node[few] >> np.uint64(64 - ID_BITS)])
    keys.sort()
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    count = np.diff(np.concatenate([new, [len(keys)]]))
    keys = keys[new]
    ids = keys & np.uint64((1 << ID_BITS) - 1)
    return (keys >> np.uint64(ID_BITS)).astype(np.int64), ids, count, node.view(np.int64)


def shingle_weights(texts: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The weight of each bin of shingles, and its document frequency over all ``texts``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, total = np.zeros(1 << BIN_BITS, np.int64), 0
        for batch in bounded(batches, "text", 1 << 20):
            ids = text_shingles(batch.column("text"))[1]
            held += np.bincount((ids >> np.uint64(ID_BITS - BIN_BITS)).astype(np.int64), minlength=1 << BIN_BITS)
            total += batch.num_rows
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays(
            [pa.array([-1, *used], pa.int32()), pa.array([total, *held[used]], pa.int64())], ["bin", "n"])

    rows = texts.mapInArrow(count, "bin int, n long").groupBy("bin").agg(F.sum("n").alias("n")).toPandas()
    held = np.zeros(1 << BIN_BITS)
    bins = rows["bin"] >= 0
    held[rows["bin"][bins]] = rows["n"][bins]
    total = max(1, rows["n"][~bins].sum())
    return np.log1p(total / np.maximum(held, 1)).astype(np.float32), held.astype(np.float32)


@lru_cache(maxsize=1)
def _draws() -> tuple[np.ndarray, np.ndarray]:
    """Gamma(2, 1) and uniform numbers that 16 bits of a shingle's hash pick from."""
    random = np.random.default_rng(20240229)
    return random.gamma(2, size=1 << 16).astype(np.float32), random.random(1 << 16).astype(np.float32)


def band_hashes(text: np.ndarray, ids: np.ndarray, weight: np.ndarray, texts: int) -> np.ndarray:
    """Hashes of each text's bands of weighted samples, then of plain ones (0 for texts without shingles)."""
    out = np.zeros((texts, 2 * BANDS), np.uint64)
    if not len(ids):
        return out.view(np.int64)
    gamma, uniform = _draws()
    starts = np.flatnonzero(np.concatenate([[True], text[1:] != text[:-1]]))
    log_weight = np.log(weight).astype(np.float32)
    own = np.zeros((len(starts), 2 * BANDS), np.uint64)
    for sample in range(BANDS * BAND_SAMPLES):
        drawn = mix(ids + np.uint64((sample + 1) * 0x5851F42D4C957F2D & (2 ** 64 - 1)))
        pick = (drawn & np.uint64(0xFFFF)).astype(np.int64)
        r, beta = gamma[pick], uniform[pick]
        level = np.floor(log_weight / r + beta)
        u, v = ((drawn >> np.uint64(shift) & np.uint64(0xFFFFFF)).astype(np.float32) for shift in (16, 40))
        c = -np.log((u + np.float32(1)) / np.float32(1 << 24)) - np.log((v + np.float32(1)) / np.float32(1 << 24))
        value = np.log(np.maximum(c, np.float32(1e-12))) - r * (level - beta) - r
        bits = value.view(np.int32)
        order = (bits ^ ((bits >> 31) & 0x7FFFFFFF)).astype(np.int64) + (1 << 31)
        name = (drawn + level.astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)
        least = np.minimum.reduceat(order.astype(np.uint64) << np.uint64(32) | name, starts)
        band = sample // BAND_SAMPLES
        own[:, band] = mix(own[:, band] ^ (least & np.uint64(0xFFFFFFFF)) + np.uint64(band + 1))
        band += BANDS
        own[:, band] = mix(own[:, band] ^ np.minimum.reduceat(drawn, starts) + np.uint64(band + 1))
    out[text[starts]] = own
    return out.view(np.int64)


def similarities(left: pa.Array, right: pa.Array, weights: np.ndarray) -> np.ndarray:
    """Jaccard similarity of each pair of texts: the weighted or the plain one, whichever is higher."""
    sides, totals, sizes = [], np.zeros(len(left)), np.zeros(len(left))
    for column in (left, right):
        text, ids, count, _ = text_shingles(column)
        weight = count * weights[(ids >> np.uint64(ID_BITS - BIN_BITS)).astype(np.int64)]
        totals += np.bincount(text, weight, len(left))
        sizes += np.bincount(text, minlength=len(left))
        sides.append((text.astype(np.uint64) << np.uint64(ID_BITS) | ids, weight, text))
    (a, wa, text), (b, wb, _) = sides
    _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    shared = np.bincount(text[i], np.minimum(wa[i], wb[j]), len(left))
    both = np.bincount(text[i], minlength=len(left))
    return np.maximum(shared / np.maximum(totals - shared, 1e-9), both / np.maximum(sizes - both, 1))


def joining_links(texts: pa.Array, label: np.ndarray, asked: np.ndarray, weights: np.ndarray) -> list[tuple[int, int]]:
    """Pairs of similar texts that join groups, from comparing each ``asked`` text with all of other groups.

    ``label`` tells the groups that are known before.  Each text has a shingle.
    """
    text, ids, count, _ = text_shingles(texts)
    weight = count * weights[(ids >> np.uint64(ID_BITS - BIN_BITS)).astype(np.int64)]
    known, at = np.unique(ids, return_inverse=True)
    begin = np.searchsorted(text, np.arange(len(texts) + 1))
    size, total = np.diff(begin), np.add.reduceat(weight, begin[:-1])
    label, out = label.copy(), []
    for row in np.flatnonzero(asked):
        if (label == label[row]).all():
            continue
        own = slice(begin[row], begin[row + 1])
        held = np.zeros(len(known))
        held[at[own]] = weight[own]
        there = held[at]
        both = np.add.reduceat((there > 0).astype(np.int64), begin[:-1])
        shared = np.add.reduceat(np.minimum(there, weight), begin[:-1])
        near = (both >= SIMILARITY * (size + size[row] - both)) | (shared >= SIMILARITY * (total + total[row] - shared))
        near = np.flatnonzero(near & (label != label[row]))
        groups, first = np.unique(label[near], return_index=True)
        out += [(int(row), int(other)) for other in near[first]]
        label[np.isin(label, groups)] = label[row]
    return out


def connected(links: DataFrame) -> DataFrame:
    """The smallest node of each node's component, for the nodes of ``links`` (a, b)."""
    both = stage(links.select("a", "b").union(links.select("b", "a")).distinct(), "links")
    labels = stage(both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("a")).alias("label")), "labels")
    while True:
        near = both.join(labels, both["b"] == labels["node"]).groupBy("a").agg(F.min("label").alias("near"))
        lower = labels.join(near, labels["node"] == near["a"]).select(
            "node", "label", F.least("label", "near").alias("next"))
        jump = labels.select(F.col("node").alias("next"), F.col("label").alias("beyond"))
        moved = stage(lower.join(jump, "next", "left").select(
            "node", "label", F.least("next", "beyond").alias("next")), "labels")
        labels = moved.select("node", F.col("next").alias("label"))
        if moved.where("label != next").isEmpty():
            return labels


def near_duplicate_classes(docs: DataFrame) -> DataFrame:
    """Group the rows of ``docs`` (doc_id, text) by near-duplicate text.

    Returns one row for each row: doc_id, ``text_key`` (a hash of the text),
    ``class_id`` (the smallest doc_id of the group), ``kept``
    (true for one row of each group, with that doc_id) and ``links`` (near
    duplicates of this text among those that it was compared with; texts that are
    in one group already aren't compared).  Texts with the same words are
    one node.  Null counts as empty text; texts without words are grouped only
    with equal ones.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    # A doc_id may be null or stand for several texts, so a text is found again by both hashes.
    keyed = docs.withColumn("text_key", text_key()).withColumn("source", F.xxhash64("doc_id", "text_key"))
    sources = keyed.select("source", "text")
    weights = docs.sparkSession.sparkContext.broadcast(shingle_weights(docs.select("text")))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", 1 << 20):
            text, ids, count, nodes = text_shingles(batch.column("text"))
            bins = (ids >> np.uint64(ID_BITS - BIN_BITS)).astype(np.int64)
            weight, frequency = (values[bins] for values in weights.value)
            bands = band_hashes(text, ids, count * weight, batch.num_rows)
            lists = pa.ListArray.from_arrays(np.arange(0, bands.size + 1, 2 * BANDS, dtype=np.int32), bands.ravel())
            # The cosine between a text's shingles and the sum of all texts, but for a constant.
            size = np.bincount(text, minlength=batch.num_rows)
            central = np.bincount(text, frequency, batch.num_rows) / np.sqrt(np.maximum(size, 1))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), batch.column("text_key"), batch.column("source"), pa.array(nodes),
                 pc.fill_null(pc.binary_length(batch.column("text")), 0), pa.array(central, pa.float32()), lists],
                ["doc_id", "text_key", "source", "node", "size", "central", "bands"])

    signed = stage(keyed.mapInArrow(sign, SIGNED)
                   .withColumn("row", F.monotonically_increasing_id()), "samples")
    owner = signed.groupBy("node").agg(F.min(F.struct("doc_id", "row")).alias("owner"))
    unique = signed.join(owner.select("node", "owner.row"), ["node", "row"]).select("node", "source", "size", "central", "bands")
    nodes = stage(unique.where(F.get("bands", F.lit(0)) != 0), "nodes")
    members = nodes.select("node", "size", "central", F.explode("bands").alias("value"))
    middles = members.groupBy("value").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.struct("central", "node"))["node"].alias("other")).where("n > 1")
    members = stage(members.drop("central").join(middles, "value"), "candidates")
    pairs = members.where("node != other").select("node", "other").distinct()
    links = stage(compare(sources, nodes, pairs, weights).where(F.col("similarity") >= SIMILARITY).select("node", "other"), "compared")
    links = links.union(stage(compare_rest(sources, nodes, members, connected(named_ends(links)), weights), "rest"))
    similar = named_ends(links.distinct())
    labels = connected(similar)
    degree = similar.select("a").union(similar.select("b")).groupBy(F.col("a").alias("node")).agg(F.count(F.lit(1)).alias("links"))
    named = stage(signed.select("doc_id", "row", "text_key", "node").join(labels, "node", "left").join(degree, "node", "left")
                  .withColumn("label", F.coalesce("label", "node")), "classes")
    first = named.groupBy("label").agg(F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first"))
    return named.join(first, "label").select(
        "doc_id", "text_key", F.col("first.doc_id").alias("class_id"), (F.col("row") == F.col("first.row")).alias("kept"),
        F.coalesce("links", F.lit(0)).alias("links"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of near duplicates, with all its columns."""
    classes = stage(near_duplicate_classes(docs), "near-duplicates")
    return drop_rows(docs, classes.where("not kept"), classes.where("kept"))


def named_ends(links: DataFrame) -> DataFrame:
    return links.select(F.col("node").alias("a"), F.col("other").alias("b"))


def find_texts(sources: DataFrame, nodes: DataFrame, asked: DataFrame) -> DataFrame:
    """The text of each node in ``asked``, from ``sources`` (source, text)."""
    needed = stage(asked.select("node").distinct().join(nodes, "node").select("node", "source"), "needed")
    near, _ = split_listed(sources, needed, "source")  # most texts have no near duplicate, and stay where they are
    return stage(near.join(needed, "source").dropDuplicates(["node"]).select("node", "text"), "texts")


def compare(sources: DataFrame, nodes: DataFrame, pairs: DataFrame, weights: Broadcast) -> DataFrame:
    """The similarity of each of ``pairs`` (node, other), from the whole texts."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in bounded(batches, "text", 1 << 20):
            found = similarities(batch.column("text"), batch.column("other_text"), weights.value[0])
            yield pa.RecordBatch.from_arrays(
                [batch.column("node"), batch.column("other"), pa.array(found)], ["node", "other", "similarity"])

    texts = find_texts(sources, nodes, pairs.select("node").union(pairs.select("other")))
    both = pairs.join(texts, "node").join(
        texts.select(F.col("node").alias("other"), F.col("text").alias("other_text")), "other")
    return both.select("node", "other", "text", "other_text").mapInArrow(measure, "node long, other long, similarity double")


def compare_rest(sources: DataFrame, nodes: DataFrame, members: DataFrame, labels: DataFrame, weights: Broadcast) -> DataFrame:
    """Links (node, other) that join groups, among ``members`` (value, node, size, n, other) of one band that ``labels`` leaves apart.

    ``other`` is the text that all members of the band were compared with.
    Members outside its group are compared with all members, in cells of two
    blocks, so that a crowded band is spread over many tasks.
    """
    named = members.where("n > 2").join(labels, "node", "left").withColumn("label", F.coalesce("label", "node"))
    main = named.where("node = other").select("value", F.col("label").alias("main"))
    named = stage(named.join(main, "value").withColumn("apart", F.col("label") != F.col("main")), "bands")
    # Bands with the same members are compared once.
    bands = (named.groupBy("value").agg(F.sum("size").alias("n"), F.sum(F.when(F.col("apart"), F.col("size"))).alias("rest"),
                                        F.bit_xor(F.xxhash64("node")).alias("all"), F.bit_xor(F.xxhash64("node", F.lit(1))).alias("same"))
             .where("rest > 0").groupBy("n", "rest", "all", "same").agg(F.min("value").alias("value")))
    blocks = lambda count: F.ceil(F.greatest(F.col(count), F.lit(1)) / BLOCK_BYTES).cast("int")
    block = lambda count: F.pmod(F.xxhash64("node"), blocks(count)).cast("int")
    cell = lambda row, column: F.struct(row.alias("row"), column.alias("column"))
    across = F.transform(F.sequence(F.lit(0), blocks("rest") - 1), lambda row: cell(row, block("n")))
    along = F.transform(F.sequence(F.lit(0), blocks("n") - 1), lambda column: cell(block("rest"), column))
    placed = named.drop("n").join(bands.select("value", "n", "rest"), "value").select(
        "value", "node", "label", "apart",
        F.explode(F.when(F.col("apart"), F.array_distinct(F.concat(across, along))).otherwise(across)).alias("cell"))

    def join_groups(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by("node").combine_chunks()
        node, label, apart = (cell.column(name).to_numpy() for name in ("node", "label", "apart"))
        found = np.array(joining_links(cell.column("text").combine_chunks(), label, apart, weights.value[0]), np.int64).reshape(-1, 2)
        return pa.table({"node": node[found[:, 0]], "other": node[found[:, 1]]})

    return (placed.join(find_texts(sources, nodes, placed), "node").select("value", "cell.row", "cell.column", "node", "label", "apart", "text")
            .groupBy("value", "row", "column").applyInArrow(join_groups, "node long, other long"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near duplicates, named by its smallest doc_id."""
    return near_duplicate_classes(spark.read.parquet(table_path(tables_dir, "documents"))).select(
        "doc_id", "class_id", "kept", "links")
