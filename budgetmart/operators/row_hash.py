"""A short stand-in for whole rows, to find equal ones without moving or keeping all their columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ROW_HASH = ["_hash_1", "_hash_2"]


def with_row_hash(rows: DataFrame) -> DataFrame:
    """Add two 64-bit hashes over all columns; null differs from every value, and NaN equals NaN."""
    cells = [cell for name in rows.columns for cell in (F.col(f"`{name}`").isNull(), F.col(f"`{name}`"))]
    return rows.select("*", *(F.xxhash64(F.lit(seed), *cells).alias(name) for seed, name in enumerate(ROW_HASH)))
