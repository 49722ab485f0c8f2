"""Columns of delivered files that are new, missing or of another type than before."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from budgetmart.plans.deliveries import qualifying_deliveries
from budgetmart.plans.layers import Layers
from budgetmart.plans.sinks import write_table
from budgetmart.schemas import BUDGET_FILE_COLUMNS, EXPENSE_FILE_COLUMNS
from budgetmart.session import work_path
from budgetmart.sources.column_types import delivered_columns
from budgetmart.sources.tables import read_table


def compare_columns(columns: DataFrame, files: DataFrame) -> DataFrame:
    """Compare the columns of each loaded delivery with those of the path's loaded delivery before it.

    ``files`` has delivery_id, path, delivered_at and is_budget.  A path's first
    delivery is compared with the columns that the loader knows, by name only.
    Each column is counted once for its own delivery and once for the next, so
    nothing is joined with itself.
    """
    in_turn = Window.partitionBy("path").orderBy("delivered_at", "delivery_id")
    loaded = files.join(columns.select("delivery_id").distinct(), "delivery_id", "left_semi").select(
        "delivery_id", "path", "is_budget", F.lead("delivery_id").over(in_turn).alias("next_id"),
        (F.row_number().over(in_turn) == 1).alias("is_first"))
    names = lambda known: F.array(*map(F.lit, known))
    no_type = F.lit(None).cast("string")
    side = lambda delivery, now, before, kind: F.struct(
        delivery.alias("delivery_id"), F.lit(now).alias("now"), F.lit(before).alias("before"),
        (kind if now else no_type).alias("type_after"), (kind if before else no_type).alias("type_before"))
    kind = F.col("type")
    sent = columns.join(loaded, "delivery_id").select("column_name", F.inline(F.array(
        side(F.col("delivery_id"), True, False, kind), side(F.col("next_id"), False, True, kind))))
    known = F.when(F.col("is_budget"), names(BUDGET_FILE_COLUMNS)).otherwise(names(EXPENSE_FILE_COLUMNS))
    expected = loaded.where("is_first").withColumn("column_name", F.explode(known)).select(
        "column_name", F.inline(F.array(side(F.col("delivery_id"), False, True, no_type))))
    both = sent.unionByName(expected).where("delivery_id is not null").groupBy("delivery_id", "column_name").agg(
        *(F.max(name).alias(name) for name in ("now", "before", "type_before", "type_after")))
    change = (F.when(~F.col("before"), "added").when(~F.col("now"), "removed")
              .when(F.col("type_before") != F.col("type_after"), "retyped"))
    return (both.withColumn("change", change).where("change is not null").join(loaded.select("delivery_id", "path"), "delivery_id")
            .select("delivery_id", "path", "column_name", "change", "type_before", "type_after"))


def landing_schema_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row for each delivery and column that is added, removed or retyped against the delivery before."""
    files = qualifying_deliveries(read_table(spark, tables_dir, "landing_deliveries"), Layers(spark, tables_dir).lookup)
    columns = write_table(delivered_columns(files.where(F.octet_length("content") > 0)), work_path(spark, "file_columns", unique=True))
    return compare_columns(columns, files)
