"""Why the totals of the published fact differ from the true budget and spend of a project."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetmart.operators.gold import GRAIN_MATCH_SQL
from budgetmart.operators.reporting import ACTUALS_SQL
from budgetmart.schemas import GRAIN


def published_totals_bridge(budget_lines: DataFrame, counted_expenses: DataFrame) -> DataFrame:
    """From true to published EUR, for each project's budget and actual spend.

    ``true_eur`` takes the current version of each budget line, and dated expense
    rows once each.  Repeats, older versions and undated rows add ``extra_eur``, rows
    without a partner lose ``unmatched_eur``, and rows with several partners are
    repeated in the fact, which adds ``multiplied_eur``.

    ``counted_expenses`` holds each different raw row once, with its ``copies``.  Both
    sides are added up by grain before they meet: how often the fact repeats a
    row is the other side's row count there, so gold itself is never built.
    """
    dated = F.col("date").isNotNull()
    zero = F.lit(0.0)
    eur = lambda name: F.coalesce(name, zero)
    budget = budget_lines.groupBy(*GRAIN).agg(
        F.count(F.lit(1)).alias("n"), F.sum(eur("budget_eur")).alias("eur"),
        F.max(F.struct("version", "landed_at", "budget_eur")).alias("current")).select(
        *GRAIN, F.lit("budget").alias("measure"), "n", "eur", F.when(dated, eur("current.budget_eur")).otherwise(zero).alias("true_eur"))
    actual = counted_expenses.groupBy(*GRAIN).agg(
        F.sum("copies").alias("n"), F.sum(eur("amount_eur") * F.col("copies")).alias("eur"), F.sum(eur("amount_eur")).alias("once")).select(
        *GRAIN, F.lit("actual").alias("measure"), "n", "eur", F.when(dated, F.col("once")).otherwise(zero).alias("true_eur"))
    side = F.struct("measure", "n", "eur", "true_eur")
    met = budget.unionByName(actual).groupBy(*GRAIN).agg(F.collect_list(side).alias("sides"), F.sum("n").alias("both"))
    own = met.select("project_id", "both", F.inline("sides")).withColumn("partners", F.col("both") - F.col("n"))
    total = lambda value, name: F.sum(value).alias(name)
    return own.groupBy("project_id", "measure").agg(
        total(F.col("true_eur"), "true_eur"), total(F.col("eur") - F.col("true_eur"), "extra_eur"),
        total(F.when(F.col("partners") == 0, F.col("eur")).otherwise(zero), "unmatched_eur"),
        total(F.when(F.col("partners") > 1, F.col("eur") * (F.col("partners") - 1)).otherwise(zero), "multiplied_eur"),
        total(F.col("eur") * F.col("partners"), "published_eur"))


# ---- reference SQL (DuckDB) -------------------------------------------------


def _measure_sql(measure: str, amount: str, true_rows: str, own: str, other: str) -> str:
    """One measure's bridge; ``own`` and ``other`` are the clean tables, aliased b (budget) and e (expenses)."""
    return f"""
SELECT c.project_id, '{measure}' AS measure, coalesce(any_value(t.eur), 0) AS true_eur,
       sum(c.eur) - coalesce(any_value(t.eur), 0) AS extra_eur,
       sum(CASE WHEN k = 0 THEN c.eur ELSE 0 END) AS unmatched_eur,
       sum(CASE WHEN k > 1 THEN c.eur * (k - 1) ELSE 0 END) AS multiplied_eur, sum(c.eur * k) AS published_eur
FROM (SELECT project_id, coalesce({amount}, 0) AS eur, (SELECT count(*) FROM {other} WHERE {GRAIN_MATCH_SQL}) AS k FROM {own}) c
LEFT JOIN (SELECT project_id, sum({amount}) AS eur FROM {true_rows} GROUP BY project_id) t ON t.project_id = c.project_id
GROUP BY c.project_id"""


PUBLISHED_TOTALS_BRIDGE_SQL = (
    f"WITH {ACTUALS_SQL.strip()}" + _measure_sql("budget", "budget_eur", "latest_budget_version", "clean_budget b", "clean_expenses e")
    + "\nUNION ALL" + _measure_sql("actual", "amount_eur", "actuals", "clean_expenses e", "clean_budget b"))
