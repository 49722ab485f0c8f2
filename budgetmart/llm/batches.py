"""Arrow batches as numpy buffers, and intermediate tables on shared storage."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StructField, StructType

from budgetmart.session import work_path

PAD = 8


def stage(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once below the shared work folder and return a frame that reads it."""
    path = work_path(df.sparkSession, "llm", name, unique=True)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def unused(df: DataFrame, name: str) -> str:
    """``name``, with underscores before it until ``df`` has no such column."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def extended(schema: StructType, **columns: DataType) -> StructType:
    """``schema`` with further nullable columns."""
    return StructType([*schema.fields, *(StructField(name, kind) for name, kind in columns.items())])


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of all texts end to end (with ``PAD`` zero bytes behind) and the n + 1 offsets.

    Null counts as empty text.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    size = int(at[-1] - at[0]) if len(column) else 0
    out = np.zeros(size + PAD, np.uint8)
    if size:
        out[:size] = np.frombuffer(data, np.uint8)[at[0]:at[-1]]
    return out, at - at[0]


def bounded(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int) -> Iterator[pa.RecordBatch]:
    """Cut batches so that the texts of each piece hold about ``max_bytes``; one longer text stands alone."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        bins = np.cumsum(sizes, dtype=np.int64) // max_bytes
        cuts = np.flatnonzero(np.diff(bins)) + 1
        for begin, end in zip([0, *cuts], [*cuts, batch.num_rows], strict=True):
            yield batch.slice(int(begin), int(end - begin))
