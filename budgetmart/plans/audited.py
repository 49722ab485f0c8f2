"""Publish a project's figures only when all its files are sound, month after month.

At the end of each month a project passes if the latest delivery of each of its
files can be loaded; its rows are then published.  Otherwise the project keeps
the rows of the last month that it passed, so a damaged file never wipes it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from budgetmart.operators.currency import attach_rate
from budgetmart.plans.deliveries import decode_deliveries
from budgetmart.plans.gold_changes import effective_deliveries
from budgetmart.plans.layers import Layers
from budgetmart.plans.sinks import folder_key, write_table
from budgetmart.session import work_path
from budgetmart.sources.tables import read_table

BUDGET = ["project_id", "delivery_id", "id", "year", "month", "department", "category", "budget_eur", "version"]
EXPENSES = ["project_id", "delivery_id", "id", "year", "month", "department", "category", "amount_local"]


def file_states(deliveries: DataFrame, layers: Layers, root: str) -> tuple[DataFrame, DataFrame]:
    """The deliveries that runs see, with status, totals and the runs they stand in; and all their rows."""
    # One entry for each calendar month.
    months = deliveries.where("delivered_at is not null").select(F.last_day(F.to_date("delivered_at"))).distinct().collect()
    runs = F.array(*(F.lit(month[0]) for month in sorted(months))).cast("array<date>")
    seen = effective_deliveries(deliveries, layers.lookup, None, max(months)[0]) if months else \
        effective_deliveries(deliveries.limit(0), layers.lookup, None, "1970-01-31")
    rows = decode_deliveries(seen, f"{root}/cells")
    totals = rows.groupBy("delivery_id").agg(F.sum("budget_eur").alias("budget_eur"), F.sum("amount_local").alias("amount_local"),
                                             F.count(F.lit(1)).alias("n_rows"))
    ends = F.lead("run_date").over(Window.partitionBy("path").orderBy("run_date"))
    status = F.coalesce("skipped", F.when(F.col("n_rows").isNull(), "unreadable").otherwise("loaded"))
    spans = seen.select("delivery_id", "path", "project_id", "original_currency", "skipped", "run_date", ends.alias("ends"))
    stands = F.filter(runs, lambda run: (run >= F.col("run_date")) & (F.col("ends").isNull() | (run < F.col("ends"))))
    files = spans.join(totals, "delivery_id", "left").select(
        "delivery_id", "path", "project_id", "original_currency", "run_date", status.alias("status"), "budget_eur", "amount_local",
        stands.alias("runs"))
    return write_table(files, f"{root}/files"), rows


def judge_projects(files: DataFrame, rates: DataFrame) -> DataFrame:
    """Each project in each run: whether it passed, and the totals of the last run that it passed."""
    now = files.select("*", F.explode("runs").alias("run")).groupBy(F.col("run").alias("run_date"), "project_id", "original_currency").agg(
        F.count_if(F.col("status") != "loaded").alias("n_bad_files"),
        F.sum("budget_eur").alias("budget_eur"), F.sum("amount_local").alias("amount_local"))
    passed = F.col("n_bad_files") == 0
    kept = F.last(F.when(passed, F.struct("run_date", "budget_eur", "amount_local")), ignorenulls=True).over(
        Window.partitionBy("project_id").orderBy("run_date").rowsBetween(Window.unboundedPreceding, 0))
    return attach_rate(now.withColumn("kept", kept), rates).select(
        "run_date", "project_id", passed.alias("passed"), "n_bad_files", F.col("kept.run_date").alias("published_run"),
        F.col("kept.budget_eur").alias("budget_eur"), (F.col("kept.amount_local") * F.col("rate")).alias("actual_eur"))


def publish_sound_projects(layers: Layers, deliveries: DataFrame, root: str) -> DataFrame:
    """Judge every project at the end of each month with deliveries, and write what is published after the last.

    Writes below ``root``: ``report`` (returned), ``budget`` and ``expenses`` (the
    published rows) and ``rejected`` (deliveries that a run saw and couldn't load,
    with the reason).
    """
    files, rows = file_states(deliveries, layers, root)
    report = write_table(judge_projects(files, layers.rates), f"{root}/report")
    write_table(files.where("status != 'loaded'").select("run_date", "delivery_id", "path", "project_id", F.col("status").alias("reason")),
                f"{root}/rejected")
    last = report.groupBy("project_id").agg(F.max("published_run").alias("published_run"))
    standing = files.join(last, "project_id").where(F.array_contains("runs", F.col("published_run")))
    published = rows.join(standing.select("delivery_id", "project_id", F.col("path").startswith("landing/budget/").alias("is_budget")),
                          "delivery_id")
    write_table(published.where("is_budget").select(*BUDGET), f"{root}/budget")
    write_table(published.where("not is_budget").select(*EXPENSES), f"{root}/expenses")
    return report


def audited_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every project's published totals in each monthly run, and whether its files were sound."""
    return publish_sound_projects(Layers(spark, tables_dir), read_table(spark, tables_dir, "landing_deliveries"),
                                  work_path(spark, "audited", folder_key(tables_dir), unique=True))
