"""Tables that grow run by run, with a marker for each part that was written completely.

A part is written as ``<table>/upto=R``, and ``commits/upto=R`` last of all.
Readers see committed parts only, so what a stopped run left behind is never
read, and the next attempt writes it again.
"""

from __future__ import annotations

from datetime import date
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetmart.plans.sinks import is_complete, list_children, write_parquet

PREFIX = "upto="


class RunTables:
    """The tables below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")

    def done(self) -> list[date]:
        """The last run of each committed part, in order."""
        runs = [name[len(PREFIX):] for name in list_children(self.spark, f"{self.root}/commits")
                if name.startswith(PREFIX) and is_complete(self.spark, f"{self.root}/commits/{name}")]
        return sorted(map(date.fromisoformat, runs))

    def path(self, table: str, run: date) -> str:
        return f"{self.root}/{table}/{PREFIX}{run.isoformat()}"

    def read(self, table: str, schema: str) -> DataFrame:
        """All committed parts of a table."""
        parts = [self.spark.read.schema(schema).parquet(self.path(table, run)) for run in self.done()]
        return reduce(DataFrame.unionByName, parts) if parts else self.spark.createDataFrame([], schema)

    def commit(self, run: date) -> None:
        write_parquet(self.spark.range(1).select(F.lit(run).alias("run_date")), self.path("commits", run))
