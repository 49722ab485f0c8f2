"""Read the landing tables of one tables folder (``<dir>/<name>.parquet``).

Every read passes the declared schema, so Parquet scans prune columns and push
filters down without a schema-inference pass over the footers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from budgetmart.schemas import LANDING_TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One landing table, read with its declared schema."""
    return spark.read.schema(LANDING_TABLES[name]).parquet(table_path(tables_dir, name))


class Landing:
    """Lazy accessors for the landing tables of one folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in LANDING_TABLES:
            return read_table(self.spark, self.tables_dir, name)
        raise AttributeError(name)
