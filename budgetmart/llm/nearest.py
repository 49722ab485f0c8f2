"""Exact k nearest rows by inner product, for many queries at once.

Queries are grouped around pivots.  Summaries of all rows give each group a
score that its queries are sure to reach k times; a row goes to a group only if
it could score as much with one of its queries.  Rows and queries travel in
packed blocks, so a crowded group is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from budgetmart.llm.batches import stage
from budgetmart.sources.tables import table_path

QUERIES_PER_GROUP, MAX_GROUPS = 512, 1024
BLOCK_ROWS = 2048
BLOCK = "group long, ids binary, vectors binary"
SCALE, QUERY_ONE_IN, NEAREST = 256, 50, 5


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    """Vectors as rows of doubles; missing components count as 0."""
    sizes = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width))
    row = np.repeat(np.arange(len(column)), sizes)
    out[row, np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)] = values
    return out


def _blocks(group: int, ids: np.ndarray, vectors: np.ndarray) -> Iterator[pa.RecordBatch]:
    kind = "<i2" if not len(vectors) or abs(vectors).max() < 2 ** 15 else "<i8"
    for at in range(0, len(ids), BLOCK_ROWS):
        part = slice(at, at + BLOCK_ROWS)
        yield pa.RecordBatch.from_arrays(
            [pa.array([group]), pa.array([ids[part].astype("<i8").tobytes()]), pa.array([vectors[part].astype(kind).tobytes()])],
            ["group", "ids", "vectors"])


def nearest_rows(vectors: DataFrame, is_query: F.Column, k: int) -> DataFrame:
    """For each query row, the ``k`` other rows of ``vectors`` (vec_id long, vector array<long>) with the highest inner product.

    Returns query_id, rank (from 1), vec_id and score; equal scores go to the
    smaller vec_id.  Rows with a null in either column take no part, and a row
    that shares a query's id counts as the query's own.
    """
    rows = stage(vectors.select("vec_id", "vector", is_query.alias("query"))
                 .where("vec_id is not null and vector is not null"), "vectors")
    empty = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    known = rows.agg(F.max(F.size("vector")), F.count_if("query")).first()
    width, queries = known[0] or 0, known[1]
    if not queries:
        return empty
    groups = min(MAX_GROUPS, -(-queries // QUERIES_PER_GROUP))
    picked = rows.where("query").orderBy(F.xxhash64("vec_id"), "vec_id", "vector").limit(groups).select("vector").toArrow()
    pivots = _matrix(picked.column(0).combine_chunks(), width)

    def nearest_pivot(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        far = np.sqrt(np.maximum(0, (x * x).sum(1)[:, None] + (pivots * pivots).sum(1) - 2 * x @ pivots.T))
        return far.argmin(1), far.min(1)

    def reach(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        most = np.full(len(pivots), -1.0)
        for batch in batches:
            group, far = nearest_pivot(_matrix(batch.column(0), width))
            np.maximum.at(most, group, far)
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(pivots))), pa.array(most)], ["group", "radius"])

    found = (rows.where("query").select("vector").mapInArrow(reach, "group long, radius double")
             .groupBy("group").agg(F.max("radius").alias("radius")).collect())
    radius = np.full(len(pivots), -1.0)
    for row in found:
        radius[row["group"]] = row["radius"]
    used = np.flatnonzero(radius >= 0)

    def bounds(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest score of each row with any query of each used group."""
        middle, spread = x @ pivots[used].T, np.sqrt((x * x).sum(1))[:, None] * radius[used]
        slack = 1e-9 * (abs(middle) + spread) + 1e-6
        return middle - spread - slack, middle + spread + slack

    def sure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        top = np.full((0, len(used)), -np.inf)
        for batch in batches:
            top = np.sort(np.concatenate([top, bounds(_matrix(batch.column(0), width))[0]]), 0)[-k - 1:]
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.tile(used, len(top))), pa.array(top.ravel())], ["group", "least"])

    # One of the k + 1 best may be the query itself.
    ranked = rows.select("vector").mapInArrow(sure, "group long, least double").withColumn(
        "place", F.row_number().over(Window.partitionBy("group").orderBy(F.desc("least")))).where(F.col("place") <= k + 1)
    least = np.full(len(pivots), -np.inf)
    for row in ranked.where(F.col("place") == k + 1).collect():
        least[row["group"]] = row["least"]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, ids = _matrix(batch.column("vector"), width), batch.column("vec_id").to_numpy()
            needed = bounds(x)[1] >= least[used]
            for column, group in enumerate(used):
                yield from _blocks(group, ids[needed[:, column]], x[needed[:, column]])

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x, ids = _matrix(batch.column("vector"), width), batch.column("vec_id").to_numpy()
            own = nearest_pivot(x)[0]
            for group in np.unique(own):
                yield from _blocks(group, ids[own == group], x[own == group])

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for query_ids, query_vectors, ids, others in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                query_ids, ids = np.frombuffer(query_ids, "<i8"), np.frombuffer(ids, "<i8")
                a, b = (np.frombuffer(v, "<i2" if len(v) == 2 * width * len(i) else "<i8").reshape(len(i), width)
                        for v, i in ((query_vectors, query_ids), (others, ids)))
                exact = a.dtype == b.dtype == np.dtype("<i2")  # then doubles hold every sum exactly
                score = (a.astype(float) @ b.T.astype(float)).astype(np.int64) if exact else a.astype(np.int64) @ b.T.astype(np.int64)
                order = np.argsort(ids, kind="stable")
                for row, query in enumerate(query_ids):
                    own = order[ids[order] != query]
                    s = score[row, own]
                    if len(s) > k:
                        cut = np.partition(s, len(s) - k)[len(s) - k]
                        above, ties = np.flatnonzero(s > cut), np.flatnonzero(s == cut)
                        keep = np.concatenate([above, ties[:k - len(above)]])
                        own, s = own[keep], s[keep]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(s), query)), pa.array(ids[own]), pa.array(s)], ["query_id", "vec_id", "score"])

    asked = rows.where("query").select("vec_id", "vector").mapInArrow(gather, BLOCK).select(
        "group", F.col("ids").alias("query_ids"), F.col("vectors").alias("query_vectors"))
    pairs = rows.select("vec_id", "vector").mapInArrow(send, BLOCK).join(asked, "group")
    scored = pairs.select("query_ids", "query_vectors", "ids", "vectors").mapInArrow(solve, "query_id long, vec_id long, score long")
    place = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return scored.withColumn("rank", place).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest rows of every fiftieth embedding, on components scaled to whole numbers."""
    rows = spark.read.parquet(table_path(tables_dir, "embeddings"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    return nearest_rows(rows.where(finite).select(F.col("vec_id").cast("long").alias("vec_id"), vector.alias("vector")),
                        F.col("vec_id") % QUERY_ONE_IN == 0, NEAREST)
