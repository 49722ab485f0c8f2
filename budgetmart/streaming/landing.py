"""Keep monthly totals current as landing files are delivered, corrected and sent again.

The stored state is each file's own totals by month, a few rows a file.  A new
delivery replaces those of its file, which takes back all that earlier ones
gave; so no delivered rows are kept or read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetmart.functions.periods import month_end
from budgetmart.operators.currency import attach_rate
from budgetmart.operators.joins import broadcast_if_small, keep_small
from budgetmart.operators.registry import project_lookup
from budgetmart.plans.deliveries import decode_deliveries, qualifying_deliveries
from budgetmart.plans.sinks import write_table
from budgetmart.session import work_path
from budgetmart.streaming import sinks

TOTALS = "project_id string, date date, n_budget_lines long, n_expense_rows long, budget_eur double, actual_eur double"


def file_totals(files: DataFrame, lookup: DataFrame, rates: DataFrame) -> DataFrame:
    """Budget and actual EUR by month of each of ``files``, one delivery of each path.

    Every file has a row with a null date as well, even an empty or unreadable
    one, which tells that this delivery took the place of all earlier ones.
    """
    own = files.select("path", "delivered_at", "delivery_id", "project_token", "is_budget", "original_currency")
    registered = broadcast_if_small(lookup.select(F.col("token").alias("project_token"), "project_id"))
    rows = decode_deliveries(files, work_path(files.sparkSession, "landing_refresh", "cells", unique=True))
    dated = rows.withColumn("date", month_end("year", "month")).where("date is not null")
    months = dated.groupBy("delivery_id", "date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("budget_eur").alias("budget_eur"), F.sum("amount_local").alias("amount_local"))
    empty = own.select("delivery_id", F.lit(None).cast("date").alias("date"), F.lit(0).cast("long").alias("n"),
                       *(F.lit(None).cast("double").alias(name) for name in ("budget_eur", "amount_local")))
    named = months.unionByName(empty).join(own, "delivery_id").join(registered, "project_token")
    lines = lambda kind: F.when(kind, F.col("n")).otherwise(0)
    return attach_rate(named, rates).select(
        "path", "delivered_at", "delivery_id", "project_id", "date", lines(F.col("is_budget")).alias("n_budget_lines"),
        lines(~F.col("is_budget")).alias("n_expense_rows"), F.when(F.col("is_budget"), F.col("budget_eur")).alias("budget_eur"),
        F.when(~F.col("is_budget"), F.col("amount_local") * F.col("rate")).alias("actual_eur"))


def newest_deliveries(files: DataFrame, stored: DataFrame | None) -> DataFrame:
    """The last delivery of each path in ``files``, unless a later one is ``stored`` already."""
    place = F.struct("delivered_at", "delivery_id")
    last = files.groupBy("path").agg(F.max(place).alias("last"))
    if stored is not None:
        known = stored.where("date is null").select("path", place.alias("known"))
        last = last.join(known, "path", "left").where("known is null or last >= known")
    return files.join(last.select("path", "last.delivery_id"), ["path", "delivery_id"], "left_semi")


def start_landing_refresh(deliveries: DataFrame, projects: DataFrame, aliases: DataFrame, rates: DataFrame,
                          target: str, checkpoint: str, trigger: dict | None = None, buckets: int = sinks.BUCKETS):
    """Keep the file totals below ``target`` current with a stream of ``deliveries``.

    A batch that runs again after a stop writes the same totals again.  Only
    buckets with a delivered file are written.
    """
    lookup, rates = keep_small(project_lookup(projects, aliases)), keep_small(rates)
    upsert = sinks.upsert_each_batch(target, ["path"], buckets)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        files = newest_deliveries(qualifying_deliveries(batch, lookup), sinks.read_latest(spark, target))
        totals = write_table(file_totals(files, lookup, rates), work_path(spark, "landing_refresh", "totals", unique=True))
        upsert(totals, batch_id)

    return sinks.each_batch(deliveries, refresh, checkpoint, trigger)


def landing_totals(spark: SparkSession, target: str) -> DataFrame:
    """Rows and EUR by project and month over all files as last delivered."""
    stored = sinks.read_latest(spark, target)
    if stored is None:
        return spark.createDataFrame([], TOTALS)
    names = ("n_budget_lines", "n_expense_rows", "budget_eur", "actual_eur")
    return stored.where("date is not null").groupBy("project_id", "date").agg(*(F.sum(name).alias(name) for name in names))
