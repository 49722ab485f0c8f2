"""Landing files that are sent again: the rows of each delivery, and what it changed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from budgetmart.functions.amounts import parse_amount, parse_whole
from budgetmart.plans.landing import in_landing_folders, with_file_status
from budgetmart.plans.layers import Layers
from budgetmart.plans.sinks import write_table
from budgetmart.session import work_path
from budgetmart.sources.files import DECODED_SCHEMA, decode_budget_files, decode_in_memory, spread_files
from budgetmart.sources.tables import read_table

#: What makes two rows of a file the same.
CONTENT = ["id", "year", "month", "department", "category", "amount"]


def qualifying_deliveries(deliveries: DataFrame, lookup: DataFrame) -> DataFrame:
    """Deliveries whose file name has the right suffix and a registered project, empty files included."""
    return with_file_status(in_landing_folders(deliveries), lookup).where("skipped is null or skipped = 'empty'")


def decode_deliveries(files: DataFrame, path: str) -> DataFrame:
    """Every row of every readable delivery (delivery_id, delivered_at, is_budget, content), with its delivery_id.

    The decoded cells are written below ``path`` first: a file that is damaged
    anywhere gives no rows, and that is only known once all of it was read.
    """
    named = files.where(F.octet_length("content") > 0).select(
        F.col("delivery_id").cast("string").alias("path"), F.col("delivered_at").cast("timestamp").alias("landed_at"), "is_budget", "content")
    budget = decode_budget_files(spread_files(named.where("is_budget"))).withColumnRenamed("path", "delivery")
    expenses = (spread_files(named.where("not is_budget").select("path", F.col("landed_at").alias("modificationTime"), "content"))
                .mapInPandas(decode_in_memory, DECODED_SCHEMA).withColumnRenamed("source_file", "delivery"))
    cells = write_table(budget.unionByName(expenses, allowMissingColumns=True), path)
    damaged = cells.where("error is not null").select("delivery").distinct()
    return cells.where("error is null").join(damaged, "delivery", "left_anti").select(
        F.col("delivery").cast("long").alias("delivery_id"), parse_whole("id").alias("id"), parse_whole("year", "int").alias("year"),
        "month", "department", "category", parse_amount("budget_eur").alias("budget_eur"), "version",
        parse_amount("amount_local").alias("amount_local"), parse_amount("amount_eur").alias("amount_eur"), "currency")


def compare_deliveries(rows: DataFrame, order: DataFrame) -> DataFrame:
    """Compare the rows of each delivery with those of the one before it.

    ``order`` has one row for each delivery: delivery_id and ``next_id``, the
    delivery that replaced it, if any.  Equal rows are counted first, so that the
    comparison is a sum for each distinct row and nothing is joined with itself.
    """
    amount = F.coalesce("budget_eur", "amount_local")
    counted = rows.withColumn("amount", amount).groupBy("delivery_id", *CONTENT).agg(F.count(F.lit(1)).alias("n"))
    side = lambda delivery, now, before: F.struct(delivery.alias("delivery_id"), now.alias("now"), before.alias("before"))
    none, n = F.lit(0).cast("long"), F.col("n")
    sides = F.array(side(F.col("delivery_id"), n, none), side(F.col("next_id"), none, n))
    both = (counted.join(order, "delivery_id").select(*CONTENT, F.explode(sides).alias("side"))
            .where("side.delivery_id is not null").groupBy("side.delivery_id", *CONTENT)
            .agg(F.sum("side.now").alias("now"), F.sum("side.before").alias("before")))
    total = lambda side: F.sum(F.when(F.col(side) > 0, F.col("amount") * F.col(side)))
    return both.groupBy("delivery_id").agg(
        F.sum("now").alias("n_rows"), F.sum(F.greatest(F.col("now") - F.col("before"), none)).alias("n_added"),
        F.sum(F.greatest(F.col("before") - F.col("now"), none)).alias("n_removed"),
        total("before").alias("amount_before"), total("now").alias("amount_after"))


def redelivery_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each file sent again: rows added and removed, and the total amount before and after.

    Only files that were delivered more than once are opened.
    """
    files = qualifying_deliveries(read_table(spark, tables_dir, "landing_deliveries"), Layers(spark, tables_dir).lookup)
    in_turn = Window.partitionBy("path").orderBy("delivered_at", "delivery_id")
    order = files.select(
        "delivery_id", "path", "delivered_at", F.lead("delivery_id").over(in_turn).alias("next_id"),
        (F.row_number().over(in_turn) > 1).alias("again")).where("again or next_id is not null")
    order = write_table(order, work_path(spark, "redeliveries", "order", unique=True))
    rows = decode_deliveries(files.join(order.select("delivery_id"), "delivery_id", "left_semi"),
                             work_path(spark, "redeliveries", "cells", unique=True))
    changes = compare_deliveries(rows, order.select("delivery_id", "next_id"))
    count = lambda name: F.coalesce(name, F.lit(0)).alias(name)
    return order.where("again").join(changes, "delivery_id", "left").select(
        "delivery_id", "path", "delivered_at", (F.coalesce("n_rows", F.lit(0)) > 0).alias("readable"),
        count("n_rows"), count("n_added"), count("n_removed"), "amount_before", "amount_after")
