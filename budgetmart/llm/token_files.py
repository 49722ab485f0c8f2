"""Token-id files: 64-bit words that each hold as many ids as fit, and a reader for them.

A file is a sequence of blocks, each followed by one line feed.  All numbers
are little-endian.  A block holds whole documents:

    header     5 unsigned 64-bit numbers: range number, documents, ids, words, escapes
    documents  doc_id (signed, null as the smallest value), ids of this file's
               documents before it, ids: three 64-bit numbers each
    words      the top 4 bits select how many ids share the other 60 bits
    escapes    position and value of ids of over 30 bits, two 64-bit numbers each

Document offsets let a reader decode a block in one vectorised step and pick a
document out of it.  Files are written by Spark's own writer, so they may lie in
any store that Spark reaches.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from budgetmart.llm.batches import bounded, stage
from budgetmart.llm.tokens import END_ID, encoder, share_vocabulary
from budgetmart.session import work_path
from budgetmart.sources.tables import table_path

#: Ids for each word; the bits of each id are 60 divided by it.
PER_WORD = np.array([60, 30, 20, 15, 12, 10, 6, 5, 4, 3, 2])
BLOCK_BYTES = 1 << 20
BLOCKS_PER_FILE = 64
NO_ID = np.iinfo(np.int64).min
DOCUMENTS = "part long, doc_id long, before long, n_tokens long, ids binary"


def _word_starts(steps: np.ndarray) -> np.ndarray:
    """Positions reached from 0 when each position leads ``steps`` further.

    Only every 64th is found one by one; the others follow by 32, 16, ... steps.
    """
    size = len(steps)
    jumps = [np.append(np.minimum(np.arange(size) + steps, size), size)]
    for _ in range(6):
        jumps.append(jumps[-1][jumps[-1]])
    at, found = 0, []
    while at < size:
        found.append(at)
        at = int(jumps[-1][at])
    begin = np.array(found, np.int64)
    for jump in reversed(jumps[:-1]):
        begin = np.stack([begin, jump[begin]], 1).ravel()
    return begin[begin < size]


def encode_ids(ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Words and escapes of unsigned ids; each word takes as many of the next ids as fit."""
    ids = ids.astype(np.uint64)
    large = np.flatnonzero(ids >> np.uint64(30))
    escapes = np.stack([large.astype(np.uint64), ids[large]], 1)
    ids[large] = 0
    selector = np.full(len(ids), len(PER_WORD) - 1, np.int8)
    for k in range(len(PER_WORD) - 2, -1, -1):
        each = int(PER_WORD[k])
        # Fewer ids remain at the end: zeros behind them fill the word.
        over = np.zeros(len(ids) + each, np.int32)
        np.cumsum(ids >= np.uint64(1 << min(60 // each, 32)), out=over[1:len(ids) + 1], dtype=np.int32)
        over[len(ids) + 1:] = over[len(ids)]
        fits = over[each:] == over[:len(ids)]
        if not fits.any():
            break
        selector[fits] = k
    begin = _word_starts(PER_WORD[selector])
    chosen = selector[begin]
    words = chosen.astype(np.uint64) << np.uint64(60)
    padded = np.concatenate([ids, np.zeros(60, np.uint64)])
    for k in np.unique(chosen):
        own, bits = np.flatnonzero(chosen == k), 60 // int(PER_WORD[k])
        for j in range(PER_WORD[k]):
            words[own] |= padded[begin[own] + j] << np.uint64(bits * j)
    return words, escapes


def decode_ids(words: np.ndarray, escapes: np.ndarray, count: int) -> np.ndarray:
    """The ``count`` ids that ``encode_ids`` packed."""
    chosen = (words >> np.uint64(60)).astype(np.int64)
    end = np.cumsum(PER_WORD[chosen])
    out = np.zeros(int(end[-1]) if len(end) else 0, np.uint64)
    for k in np.unique(chosen):
        own, each = np.flatnonzero(chosen == k), int(PER_WORD[k])
        bits = 60 // each
        mask = np.uint64((1 << bits) - 1)
        for j in range(each):
            out[end[own] - each + j] = (words[own] >> np.uint64(bits * j)) & mask
    out = out[:count]
    out[escapes[:, 0].astype(np.int64)] = escapes[:, 1]
    return out


def _block(part: int, docs: list[tuple[int, int, int]], ids: bytes) -> bytes:
    values = np.frombuffer(ids, "<u4")
    words, escapes = encode_ids(values)
    header = np.array([part, len(docs), len(values), len(words), len(escapes)], "<u8")
    return b"".join(x.tobytes() for x in (header, np.array(docs, "<i8"), words.astype("<u8"), escapes.astype("<u8")))


def write_token_files(docs: DataFrame, path: str, vocabulary: str | None = None) -> None:
    """Write the ids of ``docs`` (doc_id, text), each followed by the end id, in ascending doc_id order.

    Null ids come first, rows that share an id stay apart, and null text counts
    as empty.  Files follow each other in the order of their names.
    """
    shared = share_vocabulary(docs.sparkSession, vocabulary)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = encoder(shared.value).encode, END_ID.to_bytes(4, "little")
        part, before, held, ids, size = TaskContext.get().partitionId(), 0, [], [], 0
        flush = lambda: pa.RecordBatch.from_arrays([pa.array([_block(part, held, b"".join(ids))], pa.binary())], ["block"])
        for batch in bounded(batches, "text", 2 << 20):
            for doc_id, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                own = encode(text) + end
                held.append((NO_ID if doc_id is None else doc_id, before, len(own) // 4))
                ids.append(own)
                before, size = before + len(own) // 4, size + len(own)
                if size >= BLOCK_BYTES:
                    yield flush()
                    held, ids, size = [], [], 0
        if held:
            yield flush()

    ordered = (docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string"))
               .repartitionByRange("doc_id").sortWithinPartitions("doc_id"))
    (ordered.mapInArrow(blocks, "block binary").select(F.col("block").cast("string"))
     .write.option("maxRecordsPerFile", BLOCKS_PER_FILE).text(path))


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """Each document of the files: range number, doc_id, ids before it in that range, their number, and the ids."""

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data, at = memoryview(content.as_buffer()), 0
                while at < len(data):
                    part, docs, count, words, escapes = (int(x) for x in np.frombuffer(data, "<u8", 5, at))
                    index = np.frombuffer(data, "<i8", 3 * docs, at + 40).reshape(-1, 3)
                    at += 40 + 24 * docs
                    packed = np.frombuffer(data, "<u8", words, at)
                    large = np.frombuffer(data, "<u8", 2 * escapes, at + 8 * words).reshape(-1, 2)
                    at += 8 * words + 16 * escapes + 1  # the line feed
                    ids = decode_ids(packed, large, count).astype("<u4")
                    ends = np.cumsum(index[:, 2], dtype=np.int64)
                    offsets = pa.py_buffer(np.concatenate([[0], 4 * ends]).astype(np.int32))
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(docs, part)), pa.array(index[:, 0], mask=index[:, 0] == NO_ID),
                         pa.array(index[:, 1]), pa.array(index[:, 2]),
                         pa.Array.from_buffers(pa.binary(), docs, [None, offsets, pa.py_buffer(ids)])],
                        ["part", "doc_id", "before", "n_tokens", "ids"])

    return spark.read.format("binaryFile").load(path).select("content").mapInArrow(documents, DOCUMENTS)


def token_file_index(spark: SparkSession, path: str) -> DataFrame:
    """Each document's place among all ids of the files and a checksum of its ids, as read back."""

    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sums = pa.array([zlib.crc32(ids.as_buffer()) for ids in batch.column("ids")], pa.int64())
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], sums], [*batch.schema.names[:-1], "ids_crc32"])

    docs = read_token_files(spark, path).mapInArrow(check, DOCUMENTS.replace("ids binary", "ids_crc32 long"))
    docs = stage(docs, "token-index")
    sizes = docs.groupBy("part").agg(F.sum("n_tokens").alias("size"))
    # One row for each written range of documents.
    earlier = sizes.select("part", (F.sum("size").over(Window.orderBy("part")) - F.col("size")).alias("earlier"))
    return docs.join(earlier, "part").select(
        "doc_id", (F.col("before") + F.col("earlier")).alias("start"), "n_tokens", "ids_crc32")


def document_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as token-id files below the work folder, read them back and index them."""
    path = work_path(spark, "llm", "token-files", unique=True)
    write_token_files(spark.read.parquet(table_path(tables_dir, "documents")), path)
    return token_file_index(spark, path)
