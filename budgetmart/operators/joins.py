"""Join helpers: size-checked broadcasts and dense numbering without a single-task window."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StringType

from budgetmart.session import checkpoint_root

# A lookup side is broadcast only up to this size.  The registry, aliases and
# dimensions are small in practice, but they grow with the data and may hold
# free text, so their bytes are measured instead of assumed.
BROADCAST_MAX_BYTES = 64 << 20
ROW_BYTES = 32


def fits_broadcast(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> bool:
    """True when the rows of ``df`` take at most ``max_bytes``; reads no more rows than could fit."""
    texts = [f.name for f in df.schema.fields if isinstance(f.dataType, (StringType, BinaryType))]
    size = F.lit(ROW_BYTES + 8 * len(df.columns))
    for name in texts:
        size = size + F.coalesce(F.octet_length(F.col(f"`{name}`")), F.lit(0))
    total = df.limit(max_bytes // ROW_BYTES + 1).agg(F.sum(size)).first()[0]
    return (total or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast only after measuring it.

    Beyond the bound the side is returned unchanged and Spark plans a shuffle
    join (adaptive execution may still broadcast it if its real size is small).
    """
    return F.broadcast(df) if fits_broadcast(df, max_bytes) else df


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` in the shared checkpoint folder and return a plan that reads it.

    Used for small derived tables that several joins or size checks reuse,
    and for results that must not be recomputed differently (numbering).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


def keep_small(df: DataFrame) -> DataFrame:
    """Persist a small derived table that several joins and size checks reuse.

    The lineage of such a table is short (a few small scans), so a lost
    executor simply recomputes it; nothing is written to shared storage.
    """
    return df.persist()


def null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    """Equi-join condition on ``cols`` where null equals null.

    Spark plans ``<=>`` keys as ordinary hash/sort keys, so this stays an
    equi-join (never a nested loop).
    """
    cond = None
    for c in cols:
        term = left[c].eqNullSafe(right[c])
        cond = term if cond is None else cond & term
    return cond


def number_in_order(df: DataFrame, order: list[str], name: str) -> DataFrame:
    """Add ``name`` = 1..n over ``df`` in ascending ``order`` (nulls last).

    A window without a partition would move every row into one task.  Instead
    the rows are range-partitioned and sorted, each partition numbers its rows
    locally, and a per-partition offset (one row per partition, a proven bound)
    is broadcast back.  The sorted layout is checkpointed first so that both
    uses see the same partition boundaries.
    """
    keys = [F.col(c).asc_nulls_last() for c in order]
    laid_out = (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                .withColumn("_mid", F.monotonically_increasing_id()))
    checkpoint_root(laid_out.sparkSession)
    laid_out = laid_out.checkpoint(eager=True)
    laid_out = (laid_out.withColumn("_pid", F.shiftright("_mid", 33))
                .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid"), 33)))
    sizes = laid_out.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.withColumn(
        "_off", F.coalesce(F.sum("_n").over(Window.orderBy("_pid").rowsBetween(
            Window.unboundedPreceding, -1)), F.lit(0)))
    numbered = laid_out.join(F.broadcast(offsets.select("_pid", "_off")), "_pid")
    return (numbered.withColumn(name, (F.col("_off") + F.col("_pos") + 1).cast("int"))
            .drop("_mid", "_pid", "_pos", "_off"))
