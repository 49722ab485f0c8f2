"""Streaming versions of the ingest and reporting jobs.

Each ``start_*`` function takes a streaming DataFrame of landed rows and attaches
the sink and the checkpoint that make the job survive stops and restarts.
Registry, aliases and rates are static sides of stream-static joins.

Totals stay open for rows that land late: each micro-batch is added to the stored
row of its project-month, and repeats are recognised however late they come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetmart.functions.rates import usable, with_payload_fields
from budgetmart.operators.currency import REPORTING_CURRENCY
from budgetmart.operators.row_hash import ROW_HASH, with_row_hash
from budgetmart.operators.silver import SILVER_EXPENSE_COLUMNS, budget_lines_dated, expense_rows_prepared
from budgetmart.streaming import sinks

GRACE_DAYS = 90

MONTHLY_KEYS = ["project_id", "date"]
BUDGET_KEYS = ["project_id", "country", "date", "department", "category"]
BUDGET_ORDER = ["version", "landed_at", "budget_eur"]


def clean_expense_stream(rows: DataFrame, projects: DataFrame, aliases: DataFrame,
                         rates: DataFrame) -> DataFrame:
    """Silver expense rows from a stream of raw rows (suffix and registry rules applied)."""
    return expense_rows_prepared(rows, projects, aliases, rates).select(*SILVER_EXPENSE_COLUMNS)


def start_expense_ingest(rows: DataFrame, projects: DataFrame, aliases: DataFrame, rates: DataFrame,
                         target: str, checkpoint: str, trigger: dict | None = None):
    """Append silver expense rows to ``target``; the file sink's log makes it exactly-once."""
    return sinks.append_parquet(clean_expense_stream(rows, projects, aliases, rates), target, checkpoint,
                                trigger)


def _start_totals(rows: DataFrame, projects: DataFrame, aliases: DataFrame, rates: DataFrame, target: str,
                  checkpoint: str, values: dict[str, Column], totals: dict[str, Column], trigger: dict | None):
    """Keep ``totals`` of ``values`` per project and month over dated actual rows.

    Raw rows that are identical in every column count once however late they arrive.
    """
    dated = (expense_rows_prepared(with_row_hash(rows), projects, aliases, rates, keep=tuple(ROW_HASH))
             .where("date is not null").select(*MONTHLY_KEYS, "landed_at", "amount_eur", *ROW_HASH))
    add = sinks.fold_each_batch(target, MONTHLY_KEYS, totals)

    def refresh(batch: DataFrame, batch_id: int) -> None:
        new = sinks.first_seen(batch, ROW_HASH, "landed_at", target, batch_id)
        add(new.select(*MONTHLY_KEYS, *(value.alias(name) for name, value in values.items())), batch_id)

    return sinks.each_batch(dated, refresh, checkpoint, trigger)


def start_monthly_actuals(rows: DataFrame, projects: DataFrame, aliases: DataFrame, rates: DataFrame,
                          target: str, checkpoint: str, trigger: dict | None = None):
    """Running EUR actuals, row count and last landing per (project, month)."""
    values = {"actual_eur": F.col("amount_eur"), "n_rows": F.lit(1).cast("long"), "last_landed_at": F.col("landed_at")}
    totals = {"actual_eur": F.sum("actual_eur"), "n_rows": F.sum("n_rows"), "last_landed_at": F.max("last_landed_at")}
    return _start_totals(rows, projects, aliases, rates, target, checkpoint, values, totals, trigger)


# ---- month closing with a grace period ------------------------------------------

def closed_months(table: DataFrame, grace_days: int = GRACE_DAYS) -> DataFrame:
    """The months of :func:`month_closing_stream` whose grace period was over at the newest landing."""
    newest = table.agg(F.max("last_landed_at")).scalar()
    return table.where(F.date_add("date", 1 + grace_days).cast("timestamp_ntz") <= newest)


def start_month_closing(rows: DataFrame, projects: DataFrame, aliases: DataFrame, rates: DataFrame,
                        target: str, checkpoint: str, grace_days: int = GRACE_DAYS,
                        trigger: dict | None = None):
    """Monthly actuals that landed up to ``grace_days`` after the month's end, and the number of later rows.

    Whether a row is on time depends on its own landing only, so files may arrive
    in any order.
    """
    on_time = F.col("landed_at") <= F.date_add("date", 1 + grace_days).cast("timestamp_ntz")
    values = {"actual_eur": F.when(on_time, F.col("amount_eur")), "n_on_time": F.when(on_time, 1).otherwise(0).cast("long"),
              "n_too_late": F.when(~on_time, 1).otherwise(0).cast("long"), "last_landed_at": F.col("landed_at")}
    totals = {name: F.max(name) if name == "last_landed_at" else F.sum(name) for name in values}
    return _start_totals(rows, projects, aliases, rates, target, checkpoint, values, totals, trigger)


# ---- keyed budget table -------------------------------------------------------------

def start_budget_upsert(rows: DataFrame, projects: DataFrame, aliases: DataFrame, target: str,
                        checkpoint: str, trigger: dict | None = None):
    """Current budget line per key: highest version, then latest landing, then largest amount."""
    dated = budget_lines_dated(rows, projects, aliases).where("date is not null").select(*BUDGET_KEYS, *BUDGET_ORDER)
    last = F.max(F.struct(*BUDGET_ORDER))
    return sinks.each_batch(dated, sinks.fold_each_batch(target, BUDGET_KEYS, {name: last[name] for name in BUDGET_ORDER}),
                            checkpoint, trigger)


# ---- current rates ------------------------------------------------------------------

def start_latest_rates(responses: DataFrame, target: str, checkpoint: str, trigger: dict | None = None):
    """Per base currency, the latest usable rate by (requested_at, response_id).

    The table is bounded by the number of currency codes.
    """
    rated = with_payload_fields(responses).select(
        F.col("base_currency").alias("currency"),
        *(F.when(usable(), F.col(name)).alias(alias) for name, alias in
          (("requested_at", "rated_at"), ("response_id", "response_id"), ("eur_rate", "rate"))))
    last = F.max(F.when(F.col("rate").isNotNull(), F.struct("rated_at", "response_id", "rate")))
    latest = {name: last[name] for name in ("rated_at", "response_id", "rate")}
    return sinks.each_batch(rated, sinks.fold_each_batch(target, ["currency"], latest, buckets=1), checkpoint, trigger)


def current_rates(spark: SparkSession, target: str) -> DataFrame:
    """The maintained rate table, with EUR at 1.0 until a usable EUR response arrives."""
    empty = spark.createDataFrame([], "currency string, rate double, rated_at timestamp_ntz")
    table = sinks.as_of_latest(spark, target, empty)
    eur = spark.range(1).select(F.lit(REPORTING_CURRENCY).alias("currency"),
                                F.lit(1.0).alias("_eur_rate"))
    j = table.join(eur, "currency", "full")
    return j.select("currency",
                    F.when(F.col("rate").isNull() & F.col("_eur_rate").isNotNull(), F.col("_eur_rate"))
                    .otherwise(F.col("rate")).alias("rate"),
                    "rated_at")


def await_done(query, timeout_s: int | None = None) -> None:
    """Wait for an ``availableNow`` query to drain its input, surfacing any failure."""
    query.awaitTermination(timeout_s)
    if query.exception() is not None:
        raise query.exception()
