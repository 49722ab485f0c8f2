"""Bronze tables from whole files as they were delivered to the landing folders."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetmart.functions.amounts import parse_amount, parse_whole
from budgetmart.operators.bronze import BUDGET_SUFFIX, EXPENSE_SUFFIX
from budgetmart.plans.layers import Layers
from budgetmart.plans.sinks import folder_key, write_table
from budgetmart.session import work_path
from budgetmart.sources.files import DECODED_SCHEMA, decode_budget_files, decode_in_memory, spread_files
from budgetmart.sources.tables import read_table

COLUMNS = {"path": "string", "status": "string", "id": "bigint", "year": "int", "month": "string", "department": "string",
           "category": "string", "budget_eur": "double", "version": "string", "amount_local": "double",
           "amount_eur": "double", "currency": "string", "project_id": "string", "country": "string",
           "original_currency": "string"}


def in_landing_folders(deliveries: DataFrame) -> DataFrame:
    """Deliveries directly in one of the two folders, not in a sub-folder."""
    return deliveries.where(F.col("path").rlike(r"^landing/(budget|expenses)/[^/]+\z"))


def current_deliveries(deliveries: DataFrame) -> DataFrame:
    """The last delivery of each path directly in one of the two folders."""
    here = in_landing_folders(deliveries)
    last = here.groupBy("path").agg(F.max(F.struct("delivered_at", "delivery_id")).alias("last"))
    return here.join(last.select("path", F.col("last.delivery_id")), ["path", "delivery_id"], "left_semi")


def with_file_status(files: DataFrame, lookup: DataFrame) -> DataFrame:
    """Add the file's kind, project token and registry fields, and why it is skipped by name or size (else null)."""
    budget = F.col("path").startswith("landing/budget/")
    suffix = F.when(budget, BUDGET_SUFFIX).otherwise(EXPENSE_SUFFIX)
    name = F.element_at(F.split("path", "/"), -1)
    tagged = files.withColumns({"is_budget": budget, "fits": F.endswith(name, suffix)}).withColumn(
        "project_token", F.when(F.col("fits"), F.left(name, F.length(name) - F.length(suffix))))
    registry = lookup.select(F.col("token").alias("project_token"), "country", F.col("currency").alias("original_currency"))
    return tagged.join(registry, "project_token", "left").withColumn("skipped", (
        F.when(~F.col("fits"), "wrong_suffix").when(F.col("country").isNull(), "unregistered")
        .when(F.coalesce(F.octet_length("content"), F.lit(0)) == 0, "empty")))


def _typed(rows: DataFrame, cells: dict[str, Column]) -> DataFrame:
    """All columns of the result, from text cells where it has them."""
    out = []
    for name, kind in COLUMNS.items():
        cell = cells.get(name, F.lit(None).cast("string"))
        if kind != "string":
            cell = parse_amount(cell) if kind == "double" else parse_whole(cell, kind)
        out.append(cell.alias(name))
    return rows.select(*out)


def ingest_landing_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row of the loaded budget and expense files, and one row for each skipped file with the reason.

    Writes the bronze budget table, the bronze expense table and the manifest of
    skipped files, and returns them together.
    """
    layers = Layers(spark, tables_dir)
    files = with_file_status(current_deliveries(read_table(spark, tables_dir, "landing_deliveries")), layers.lookup)
    open_files = files.where("skipped is null").withColumn("landed_at", F.col("delivered_at").cast("timestamp"))
    named = files.select("path", "project_token", "country", "original_currency")
    out = work_path(spark, "landing_bronze", folder_key(tables_dir), unique=True)

    budget = write_table(decode_budget_files(spread_files(open_files.where("is_budget"))), f"{out}/budget_cells")
    databases = open_files.where("not is_budget").select("path", F.col("landed_at").alias("modificationTime"), "content")
    expenses = write_table(spread_files(databases).mapInPandas(decode_in_memory, DECODED_SCHEMA), f"{out}/expense_cells").withColumn(
        "path", F.concat(F.lit("landing/expenses/"), "source_file"))

    bad = budget.where("error is not null").select("path").union(expenses.where("error is not null").select("path")).distinct()
    # A database without rows is decoded to nothing at all.
    silent = open_files.select("path").join(budget.select("path").union(expenses.select("path")).distinct(), "path", "left_anti")
    unreadable = bad.union(silent).select("path", F.lit("unreadable").alias("status"))
    skipped = files.where("skipped is not null").select("path", F.col("skipped").alias("status")).union(unreadable)
    manifest = write_table(_typed(skipped, {"path": F.col("path"), "status": F.col("status")}), f"{out}/skipped_files")

    parts = []
    for cells, table in ((budget, "bronze_budget"), (expenses, "bronze_expenses")):
        rows = cells.where("error is null").join(bad, "path", "left_anti").join(named, "path")
        own = {name: F.col(name) for name in COLUMNS if name in cells.columns}
        own |= {"status": F.lit("loaded"), "project_id": F.col("project_token"), "country": F.col("country")}
        if table == "bronze_expenses":
            own["original_currency"] = F.col("original_currency")
        parts.append(write_table(_typed(rows, own), f"{out}/{table}"))
    return parts[0].unionByName(parts[1]).unionByName(manifest)
