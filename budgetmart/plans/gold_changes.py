"""Keep gold current as landing files are added, corrected and damaged, and hand each month's changes on.

A delivery gives rows from the run that sees it first until the run that sees
the next delivery of its file.  A gold row stands while both of its rows do, so
one join tells in which runs it came and went; no run rereads or rebuilds gold.
Kept below the root folder (see :mod:`budgetmart.plans.runs`):

* ``files/upto=R`` -- the deliveries that took effect in the runs up to R
* ``rows/upto=R`` -- their rows, converted
* ``changes/upto=R`` -- the gold rows that these runs added or took away

Adding up the changes to any run gives gold as of that run.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from budgetmart.functions.periods import month_end
from budgetmart.operators.currency import attach_rate
from budgetmart.operators.gold import GOLD_COLUMNS
from budgetmart.operators.joins import broadcast_if_small, null_safe_on
from budgetmart.plans.deliveries import decode_deliveries, qualifying_deliveries
from budgetmart.plans.layers import Layers
from budgetmart.plans.runs import RunTables
from budgetmart.plans.sinks import folder_key, write_table
from budgetmart.schemas import GRAIN
from budgetmart.session import work_path
from budgetmart.sources.tables import read_table

FILES = "delivery_id long, path string, run_date date, project_id string"
SPENT = ["amount_local", "original_currency", "rate", "amount_eur"]
ROWS = ("delivery_id long, is_budget boolean, project_id string, country string, date date, department string, category string, "
        "budget_eur double, amount_local double, original_currency string, rate double, amount_eur double, n long")
CHANGES = ("run_date date, department string, category string, budget_eur double, project_id string, country string, date date, "
           "amount_local double, original_currency string, rate double, amount_eur double, n_change long")


def effective_deliveries(deliveries: DataFrame, lookup: DataFrame, after: date | None, last: date) -> DataFrame:
    """The last delivery of each file in each month after ``after`` and up to ``last``."""
    run = F.last_day(F.to_date("delivered_at"))
    files = qualifying_deliveries(deliveries, lookup).withColumn("run_date", run).where(run <= F.lit(last))
    if after is not None:
        files = files.where(run > F.lit(after))
    newest = files.groupBy("path", "run_date").agg(F.max(F.struct("delivered_at", "delivery_id"))["delivery_id"].alias("delivery_id"))
    registered = broadcast_if_small(lookup.select(F.col("token").alias("project_token"), "project_id"))
    return files.join(newest, ["path", "run_date", "delivery_id"], "left_semi").join(registered, "project_token")


def converted_rows(files: DataFrame, rates: DataFrame, path: str) -> DataFrame:
    """The distinct rows of each delivery in silver form, with their number."""
    own = files.select("delivery_id", "is_budget", "project_id", "country", "original_currency")
    rows = decode_deliveries(files, path).withColumn("date", month_end("year", "month")).join(own, "delivery_id")
    # Budget rows have no currency of their own.
    rows = attach_rate(rows.withColumn("original_currency", F.when(~F.col("is_budget"), F.col("original_currency"))), rates)
    rows = rows.withColumn("amount_eur", F.col("amount_local") * F.col("rate"))
    return rows.groupBy("delivery_id", "is_budget", *GRAIN, "budget_eur", *SPENT).agg(F.count(F.lit(1)).alias("n"))


def gold_changes(rows: DataFrame, files: DataFrame, after: date | None) -> DataFrame:
    """Gold rows that came or went after ``after``, by run, from ``rows`` and the deliveries (``files``) that gave them."""
    in_turn = Window.partitionBy("path").orderBy("run_date")
    spans = files.select("delivery_id", F.col("run_date").alias("begins"), F.lead("run_date").over(in_turn).alias("ends"))
    spans = broadcast_if_small(spans if after is None else spans.where(F.col("ends").isNull() | (F.col("ends") > F.lit(after))))
    standing = rows.join(spans, "delivery_id")
    budget, spent = standing.where("is_budget").alias("b"), standing.where("not is_budget").alias("e")
    begins, ends = F.greatest("b.begins", "e.begins"), F.least("b.ends", "e.ends")  # no end: still standing
    pairs = budget.join(spent, null_safe_on(budget, spent, GRAIN) & (ends.isNull() | (begins < ends)))
    copies = F.col("b.n") * F.col("e.n")
    steps = F.array(F.struct(begins.alias("run_date"), copies.alias("n")), F.struct(ends.alias("run_date"), (-copies).alias("n")))
    columns = [F.col(f"{'e' if name in SPENT else 'b'}.{name}").alias(name) for name in GOLD_COLUMNS]
    moved = pairs.select(*columns, F.explode(steps).alias("step")).where("step.run_date is not null")
    if after is not None:
        moved = moved.where(F.col("step.run_date") > F.lit(after))
    return (moved.groupBy(F.col("step.run_date").alias("run_date"), *GOLD_COLUMNS).agg(F.sum("step.n").alias("n_change"))
            .where("n_change != 0"))


def refresh_gold(layers: Layers, deliveries: DataFrame, root: str, last: date) -> DataFrame:
    """Bring the gold below ``root`` up to the run at ``last`` (a month's last day), and return all changes so far.

    Only new deliveries are opened, and only rows of their projects are joined.
    """
    tables = RunTables(layers.spark, root)
    done = tables.done()
    after = done[-1] if done else None
    if after is None or after < last:
        new = effective_deliveries(deliveries, layers.lookup, after, last)
        columns = [part.split()[0] for part in ROWS.split(", ")]
        files = write_table(new.select("delivery_id", "path", "run_date", "project_id"), tables.path("files", last))
        rows = converted_rows(new, layers.rates, work_path(layers.spark, "gold_changes", "cells", unique=True))
        rows = write_table(rows.select(*columns), tables.path("rows", last))
        touched = broadcast_if_small(files.select("project_id").distinct())
        known = lambda name, schema: tables.read(name, schema).join(touched, "project_id", "left_semi")
        changes = gold_changes(rows.unionByName(known("rows", ROWS)), files.unionByName(known("files", FILES)), after)
        write_table(changes.select("run_date", *GOLD_COLUMNS, "n_change"), tables.path("changes", last))
        tables.commit(last)
    return tables.read("changes", CHANGES)


def gold_as_of(changes: DataFrame, run: date) -> DataFrame:
    """Each distinct gold row as of ``run``, with its number of copies."""
    return (changes.where(F.col("run_date") <= F.lit(run)).groupBy(*GOLD_COLUMNS).agg(F.sum("n_change").alias("copies"))
            .where("copies != 0"))


def gold_delta_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The changes of gold in every month with deliveries."""
    deliveries = read_table(spark, tables_dir, "landing_deliveries")
    last = deliveries.agg(F.max(F.last_day(F.to_date("delivered_at")))).first()[0]
    root = work_path(spark, "gold_changes", folder_key(tables_dir), unique=True)
    return refresh_gold(Layers(spark, tables_dir), deliveries, root, last or date(1970, 1, 31))
