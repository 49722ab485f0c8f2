"""Stream sinks: append-only Parquet tables and keyed tables.

Without a table format that supports MERGE, keyed tables are kept in buckets:
``N`` is a hash of the key's first column (the project: files land per project,
so a batch's keys gather in few buckets).  A micro-batch writes new versions of
the buckets that its keys fall in, as ``table/v=<batch>/_bucket=N``, and last of
all ``current/v=<batch>``, which lists the version of every bucket.  Readers
follow the newest complete list, so a stop at any point leaves the table as it
was.  The cost of a batch grows with the buckets it touches, not with the table.

The table is the only state.  A batch replaces its keys (``upsert_each_batch``)
or is added to what they hold (``fold_each_batch``).  A batch that runs again
after a failure starts from the list before its own, so it writes the same rows
again: the sinks are idempotent and the query's checkpoint makes them
exactly-once.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetmart.operators.joins import null_safe_on
from budgetmart.plans.sinks import is_complete, list_children, write_table

VERSION_PREFIX = "v="
KEYED_TABLE, CURRENT, SEEN = "table", "current", "seen"
BUCKET = "_bucket"
# Hash buckets of a keyed table; a micro-batch rewrites only the ones it touches.
BUCKETS = 16


def latest_version(spark: SparkSession, root: str, before: int | None = None) -> int | None:
    """Highest version number under ``root`` (and below ``before``) whose write completed."""
    versions = sorted((int(n[len(VERSION_PREFIX):]) for n in list_children(spark, root)
                       if n.startswith(VERSION_PREFIX)), reverse=True)
    for v in versions:
        if (before is None or v < before) and is_complete(spark, f"{root.rstrip('/')}/{VERSION_PREFIX}{v}"):
            return v
    return None


def read_latest(spark: SparkSession, root: str) -> DataFrame | None:
    """The current content of a keyed table, or None."""
    root = root.rstrip("/")
    listed = latest_version(spark, f"{root}/{CURRENT}")
    return None if listed is None else _read_buckets(spark, root, _bucket_versions(spark, root, listed))


def _bucket_versions(spark: SparkSession, root: str, version: int | None) -> dict[int, int]:
    """The version of each bucket (as many rows as buckets)."""
    if version is None:
        return {}
    return {r["bucket"]: r["version"] for r in spark.read.parquet(f"{root}/{CURRENT}/{VERSION_PREFIX}{version}").collect()}


def _read_buckets(spark: SparkSession, root: str, versions: dict[int, int]) -> DataFrame:
    return spark.read.parquet(*(f"{root}/{KEYED_TABLE}/{VERSION_PREFIX}{v}/{BUCKET}={b}" for b, v in versions.items()))


def _merge_each_batch(root: str, key: str, buckets: int, merge: Callable[[DataFrame, DataFrame], DataFrame]):
    """foreachBatch function that writes ``merge(stored, batch)`` for the buckets that the batch touches.

    Only the distinct bucket numbers of the batch (at most ``buckets`` small
    ints) reach the driver.
    """
    root = root.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        bucket = F.pmod(F.xxhash64(F.col(key)), F.lit(buckets)).cast("int")
        updates = batch.withColumn(BUCKET, bucket).persist()
        touched = [r[0] for r in updates.select(BUCKET).distinct().collect()]
        # A batch that runs again starts from the list before its own.
        versions = _bucket_versions(spark, root, latest_version(spark, f"{root}/{CURRENT}", before=batch_id))
        stored = {b: v for b, v in versions.items() if b in touched}
        merged = updates
        if stored:
            merged = merge(_read_buckets(spark, root, stored).withColumn(BUCKET, bucket), updates)
        if touched:
            merged.write.mode("overwrite").partitionBy(BUCKET).parquet(f"{root}/{KEYED_TABLE}/{VERSION_PREFIX}{batch_id}")
            listed = [*(versions | dict.fromkeys(touched, batch_id)).items()]
            (spark.createDataFrame(listed, "bucket int, version long").coalesce(1)
             .write.mode("overwrite").parquet(f"{root}/{CURRENT}/{VERSION_PREFIX}{batch_id}"))
        updates.unpersist()
    return write


def upsert_each_batch(root: str, keys: list[str], buckets: int = BUCKETS):
    """foreachBatch function that replaces the batch's keys, which compare null-safely."""
    return _merge_each_batch(root, keys[0], buckets, lambda stored, updates: stored.join(
        updates, null_safe_on(stored, updates, keys), "left_anti").unionByName(updates))


def fold_each_batch(root: str, keys: list[str], totals: dict[str, Column], buckets: int = BUCKETS):
    """foreachBatch function that adds the batch to what its keys hold.

    ``totals`` are aggregates named like the columns they read, such as a sum of
    sums or a latest of latest, so that they apply to rows and stored totals alike.
    """
    fold = lambda rows, *more: rows.groupBy(*keys, *more).agg(*(total.alias(name) for name, total in totals.items()))
    # Few rows are left of each bucket, so each is written as one file.
    merge = _merge_each_batch(root, keys[0], buckets, lambda stored, updates: fold(
        stored.unionByName(updates), BUCKET).repartition(BUCKET))
    return lambda batch, batch_id: merge(fold(batch).coalesce(1) if buckets == 1 else fold(batch), batch_id)


def first_seen(rows: DataFrame, row_hash: list[str], landed: str, root: str, batch_id: int) -> DataFrame:
    """The rows of a batch that no earlier batch held, each once, remembered below ``root``.

    Equal rows landed at the same time, so only what landed between the batch's
    first and last landing is read again, however long ago it arrived.
    """
    spark, seen = rows.sparkSession, f"{root.rstrip('/')}/{SEEN}"
    earlier = [name for name in list_children(spark, seen)
               if name.startswith(VERSION_PREFIX) and int(name[len(VERSION_PREFIX):]) < batch_id]
    new = rows.dropDuplicates(row_hash)
    if earlier:
        first, last = rows.agg(F.min(landed), F.max(landed)).first()
        known = spark.read.schema(rows.schema).parquet(*(f"{seen}/{name}" for name in earlier))
        known = known.where(F.col(landed).between(F.lit(first), F.lit(last)) | F.col(landed).isNull())
        new = new.join(known, row_hash, "left_anti")
    return write_table(new, f"{seen}/{VERSION_PREFIX}{batch_id}")


def append_parquet(df: DataFrame, path: str, checkpoint: str, trigger: dict | None = None,
                   query_name: str | None = None):
    """Start an exactly-once append of a stream into a Parquet folder."""
    writer = (df.writeStream.format("parquet").outputMode("append")
              .option("path", path).option("checkpointLocation", checkpoint))
    if query_name:
        writer = writer.queryName(query_name)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def each_batch(df: DataFrame, write: Callable[[DataFrame, int], None], checkpoint: str, trigger: dict | None = None):
    """Start a stream that hands each micro-batch to ``write``."""
    return (df.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**(trigger or {"availableNow": True})).start())


def as_of_latest(spark: SparkSession, root: str, empty: DataFrame) -> DataFrame:
    """The current content of a keyed table, or ``empty`` when nothing was written yet."""
    df = read_latest(spark, root)
    return df if df is not None else empty

