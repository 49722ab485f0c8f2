"""The best documents for each query text, ranked by the words that they share.

A word's weight falls with the number of documents that hold it.  Its impact on
a document rises with how often it stands there, up to a limit, and falls with
the document's length.  A score adds up weight times impact over the query's words.

All documents are scored against a batch of queries in one pass.  The impacts of
a document's words are folded by hash into a short sketch that keeps the
greatest impact in each place.  One matrix product of sketches and query weights
bounds all scores from above.  Documents are then scored exactly, from the
highest bound down, until the bound falls below the worst of the best scores.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from budgetmart.llm.batches import bounded, stage
from budgetmart.llm.words import split_words
from budgetmart.sources.tables import table_path

BEST = 50
#: Queries are asked in blocks that hold about so many words and texts; one longer text is a block of its own.
BLOCK_WORDS, BLOCK_QUERIES = 1 << 16, 512
#: Sketches have two places or more for each distinct word, up to this width.
MAX_WIDTH = 1 << 13
#: Sketches hold impacts in steps of this size, rounded up.
IMPACT_STEP = 4096
#: Words are told apart by so many bits of their hash; the others number the texts of a batch.
WORD_BITS, BATCH_TEXTS = 51, 1 << 13
SCORED_AT_ONCE = 256
NO_ID = np.iinfo(np.int64).min


@dataclass
class Counts:
    """The distinct words of a batch of texts, text by text: text number, word and how often it stands there."""

    text: np.ndarray
    word: np.ndarray
    times: np.ndarray
    size: np.ndarray  # words of each text


def count_words(column: pa.Array) -> Counts:
    words = split_words(column)
    size = np.diff(words.first)
    keys = (np.repeat(np.arange(len(size), dtype=np.uint64), size) << np.uint64(WORD_BITS)) | words.hash >> np.uint64(64 - WORD_BITS)
    keys.sort()
    new = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    times = np.diff(np.concatenate([new, [len(keys)]]))
    keys = keys[new]
    return Counts((keys >> np.uint64(WORD_BITS)).astype(np.int64), (keys & np.uint64((1 << WORD_BITS) - 1)).astype(np.int64), times, size)


def text_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in bounded(batches, "text", 4 << 20):
        for at in range(0, batch.num_rows, BATCH_TEXTS):
            yield batch.slice(at, BATCH_TEXTS)


def query_words(queries: DataFrame) -> DataFrame:
    """The distinct words of each query (item_id, text), with the number of its block."""

    def words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in text_batches(batches):
            own = count_words(batch.column("text"))
            yield pa.RecordBatch.from_arrays([batch.column("item_id").take(pa.array(own.text)), pa.array(own.word)], ["item_id", "word"])

    found = stage(queries.select(F.col("item_id").cast("long").alias("item_id"), F.col("text").cast("string").alias("text"))
                  .mapInArrow(words, "item_id long, word long").distinct(), "query-words")
    total, items = found.agg(F.count(F.lit(1)), F.count_distinct(F.coalesce("item_id", F.lit(NO_ID)))).first()
    blocks = max(1, -(-total // BLOCK_WORDS), -(-items // BLOCK_QUERIES))
    return found.withColumn("block", F.pmod(F.xxhash64("item_id"), F.lit(blocks)))


@dataclass
class Corpus:
    """Counts over all documents: those with a word, their words, and the documents that hold each of ``words``."""

    docs: int
    size: int
    held: np.ndarray


def measure_corpus(docs: DataFrame, words: np.ndarray) -> Corpus:
    """Counts of all ``docs`` (text); what reaches the driver is bounded by the number of ``words``."""
    shared = docs.sparkSession.sparkContext.broadcast(words)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, total, size = shared.value, 0, 0
        held = np.zeros(len(known), np.int64)
        for batch in text_batches(batches):
            own = count_words(batch.column("text"))
            at = np.searchsorted(known, own.word)
            hit = known[np.minimum(at, len(known) - 1)] == own.word
            held += np.bincount(at[hit], minlength=len(known))
            total, size = total + np.count_nonzero(own.size), size + int(own.size.sum())
        used = np.flatnonzero(held)
        yield pa.RecordBatch.from_arrays([pa.array([-2, -1, *used], pa.int64()), pa.array([total, size, *held[used]], pa.int64())], ["word", "n"])

    rows = docs.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n")).toPandas()
    sums = dict(zip(rows["word"], rows["n"], strict=True))
    return Corpus(sums.get(-2, 0), sums.get(-1, 0), np.array([sums.get(k, 0) for k in range(len(words))], np.int64))


@dataclass
class Queries:
    """A block of queries: all their words in order, each word's weight, and each query's words by number."""

    ids: list[int | None]
    words: np.ndarray
    weight: np.ndarray
    own: list[np.ndarray]
    corpus: Corpus

    def impacts(self, counts: Counts) -> np.ndarray:
        times = counts.times.astype(np.int64)
        length = 50 + 50 * counts.size.astype(np.int64) * self.corpus.docs // max(self.corpus.size, 1)
        return 1_000_000_000 * times // (1000 * times + 20 * length[counts.text])

    def place_weights(self, width: int) -> np.ndarray:
        """The weight that each query (column) gives to each place of a sketch."""
        out = np.zeros((width, len(self.own)), np.float32)
        for column, words in enumerate(self.own):
            np.add.at(out[:, column], self.words[words] & (width - 1), self.weight[words].astype(np.float32))
        return out


def sketch(counts: Counts, impact: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Texts of like size and their sketches: the greatest impact, in steps, of the words that share a place."""
    distinct = np.bincount(counts.text, minlength=len(counts.size))
    width = np.minimum(1 << np.ceil(np.log2(np.maximum(2 * distinct, 64))).astype(np.int64), MAX_WIDTH)
    steps = (-(-impact // IMPACT_STEP)).astype(np.float32)
    for each in np.unique(width[distinct > 0]):
        texts = np.flatnonzero((width == each) & (distinct > 0))
        row = np.full(len(width), -1)
        row[texts] = np.arange(len(texts))
        at = row[counts.text]
        own = at >= 0
        out = np.zeros(len(texts) * each, np.float32)
        np.maximum.at(out, at[own] * each + (counts.word[own] & (each - 1)), steps[own])
        yield texts, out.reshape(len(texts), each)


def score_bounds(queries: Queries, counts: Counts, impact: np.ndarray, weights: dict[int, np.ndarray]) -> np.ndarray:
    """For each query (row) and text, a number that its score doesn't exceed."""
    out = np.zeros((len(queries.own), len(counts.size)), np.float32)
    for texts, sketches in sketch(counts, impact):
        width = sketches.shape[1]
        if width not in weights:
            weights[width] = queries.place_weights(width)
        out[:, texts] = (sketches @ weights[width]).T
    return out * np.float32(IMPACT_STEP * 1.0001)  # more than single precision may lose


class BestTexts:
    """The best texts of one query so far: scores, highest first, and their ids, ties in ascending order."""

    def __init__(self, size: int):
        self.size = size
        self.score, self.doc_id = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        return int(self.score[-1]) if len(self.score) == self.size else 1

    def add(self, score: np.ndarray, doc_id: np.ndarray) -> None:
        score, doc_id = np.concatenate([self.score, score]), np.concatenate([self.doc_id, doc_id])
        order = np.lexsort((doc_id, -score))[:self.size]
        self.score, self.doc_id = score[order], doc_id[order]


def score_texts(queries: Queries, counts: Counts, doc_id: np.ndarray, best: list[BestTexts], weights: dict[int, np.ndarray]) -> int:
    """Update the best texts of each query from a batch; returns how many scores were worked out."""
    impact = queries.impacts(counts)
    bounds = score_bounds(queries, counts, impact, weights)
    place = np.searchsorted(queries.words, counts.word)
    hit = np.flatnonzero(queries.words[np.minimum(place, len(queries.words) - 1)] == counts.word)
    text, word, impact = counts.text[hit], place[hit], impact[hit]
    first = np.searchsorted(text, np.arange(len(counts.size) + 1))
    weight, scored = np.zeros(len(queries.words), np.int64), 0
    for own, top, bound in zip(queries.own, best, bounds, strict=True):
        asked = np.flatnonzero(bound >= top.least)
        asked = asked[np.argsort(-bound[asked], kind="stable")]
        weight[own] = queries.weight[own]
        for at in range(0, len(asked), SCORED_AT_ONCE):
            some = asked[at:at + SCORED_AT_ONCE]
            some = some[bound[some] >= top.least]
            if not len(some):
                break
            size = first[some + 1] - first[some]
            begin = np.cumsum(size) - size
            words = np.arange(int(size.sum())) + np.repeat(first[some] - begin, size)
            sums = np.concatenate([[0], np.cumsum(weight[word[words]] * impact[words])])
            score = sums[begin + size] - sums[begin]
            good = score >= top.least
            top.add(score[good], doc_id[some[good]])
            scored += len(some)
        weight[own] = 0
    return scored


def best_rows(rows: DataFrame, best: int, *group: str) -> DataFrame:
    """The highest scores of each group, with their ``rank``; equal scores by ascending doc_id, null first."""
    order = Window.partitionBy(*group).orderBy(F.col("score").desc(), "doc_id")
    return rows.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)


def search_block(docs: DataFrame, words: pd.DataFrame, best: int) -> DataFrame:
    """The best documents for the queries of one block (item_id, word)."""
    known, place = np.unique(words["word"].to_numpy(), return_inverse=True)
    corpus = measure_corpus(docs, known)
    weight = np.floor(1000 * np.log((2 * corpus.docs + 2) / (2 * corpus.held + 1))).astype(np.int64)
    groups = words.assign(place=place).groupby("item_id", dropna=False)["place"]
    ids, own = zip(*((None if pd.isna(item) else int(item), places.to_numpy()) for item, places in groups), strict=True)
    shared = docs.sparkSession.sparkContext.broadcast(Queries(list(ids), known, weight, list(own), corpus))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = shared.value
        tops, weights = [BestTexts(best) for _ in queries.own], {}
        for batch in text_batches(batches):
            doc_id = batch.column("doc_id").fill_null(NO_ID).to_numpy()
            score_texts(queries, count_words(batch.column("text")), doc_id, tops, weights)
        found = np.concatenate([top.doc_id for top in tops])
        items = [item for item, top in zip(queries.ids, tops, strict=True) for _ in top.score]
        yield pa.RecordBatch.from_arrays(
            [pa.array(items, pa.int64()), pa.array(found, mask=found == NO_ID), pa.array(np.concatenate([top.score for top in tops]))],
            ["item_id", "doc_id", "score"])

    rows = docs.mapInArrow(score, "item_id long, doc_id long, score long").withColumn("task", F.spark_partition_id() % 64)
    return best_rows(best_rows(rows, best, "item_id", "task").drop("rank"), best, "item_id").select("item_id", "rank", "doc_id", "score")


def search_documents(docs: DataFrame, queries: DataFrame, best: int = BEST) -> DataFrame:
    """The ``best`` documents (doc_id, text) for each of ``queries`` (item_id, text): item_id, rank, doc_id, score.

    Words are runs of ASCII digits and letters, in any case, and non-ASCII
    characters.  Only scores above 0 count; equal ones rank by ascending doc_id,
    null first.  Null and empty texts have no words.  Queries that share an id
    are asked as one, with the words of all; rows that share a doc_id are ranked
    one by one.  Other columns are ignored.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    words, out = query_words(queries), None
    for row in words.select("block").distinct().orderBy("block").collect():  # one small number for each block
        block = words.where(F.col("block") == row["block"]).select("item_id", "word").toPandas()
        found = stage(search_block(docs, block, best), "best-documents")
        out = found if out is None else out.unionByName(found)
    return docs.sparkSession.createDataFrame([], "item_id long, rank int, doc_id long, score long") if out is None else out


def search_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The documents most like each benchmark text."""
    return search_documents(*(spark.read.parquet(table_path(tables_dir, name)) for name in ("documents", "benchmark")))
