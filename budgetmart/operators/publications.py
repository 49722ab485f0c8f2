"""What monthly publications said: budgets, actuals and rates as known at the end of each month.

A run sees the rows that landed, and the rates that were requested, before the
next month begins.  All runs come from one pass over the rows: each row counts
from the run that sees it first, and what a later run adds is summed up over
the runs.  Only totals by project and run, a few rows each, are laid out by run.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from budgetmart.functions.amounts import parse_amount
from budgetmart.functions.periods import month_end
from budgetmart.operators.bronze import tagged_expense_rows
from budgetmart.operators.currency import REPORTING_CURRENCY, USABLE_RATES_SQL, usable_rates
from budgetmart.operators.silver import SILVER_SQL
from budgetmart.operators.versions import BUDGET_KEY

FIRST_RUN, LAST_RUN = date(2022, 1, 31), date(2025, 12, 31)


def seen_in(landed: Column | str, first: date, last: date) -> Column:
    """The last day of the month whose run is the first to see a row; null if none up to ``last`` does."""
    run = F.greatest(F.last_day(F.to_date(landed)), F.lit(first))
    return F.when(F.col(landed).isNotNull() & (run <= F.lit(last)), run)


def runs_from(first: Column | str, last: date) -> Column:
    """An array of all runs from ``first`` to ``last``."""
    months = F.sequence(F.trunc(first, "month"), F.trunc(F.lit(last), "month"), F.expr("interval 1 month"))
    return F.transform(months, F.last_day)


def rates_by_run(rate_responses: DataFrame, first: date, last: date) -> DataFrame:
    """The EUR rate of each currency as of each run: ``currency, run_date, rate``; no row before the first usable response.

    EUR converts at 1 as long as it has no response of its own.
    """
    newest = (usable_rates(rate_responses).withColumn("run_date", seen_in("requested_at", first, last)).where("run_date is not null")
              .groupBy("currency", "run_date").agg(F.max_by("rate", F.struct("requested_at", "response_id")).alias("rate")))
    eur = rate_responses.sparkSession.range(1).select(F.lit(REPORTING_CURRENCY).alias("currency"), F.lit(first).alias("since"))
    since = newest.groupBy("currency").agg(F.min("run_date").alias("since")).unionByName(eur).groupBy("currency").agg(F.min("since").alias("since"))
    every = since.select("currency", F.explode(runs_from("since", last)).alias("run_date"))
    known = F.last("rate", ignorenulls=True).over(Window.partitionBy("currency").orderBy("run_date"))
    return every.join(newest, ["currency", "run_date"], "left").select(
        "currency", "run_date", F.coalesce(known, F.when(F.col("currency") == REPORTING_CURRENCY, 1.0)).alias("rate"))


def budget_changes(budget_lines: DataFrame, first: date, last: date) -> DataFrame:
    """By how much each run changes a project's budget: ``project_id, run_date, budget, budgets, keys``.

    The current line of a key is its greatest by version, landing and amount.
    From run to run it can only be replaced, so the changes add up to the
    budget as of any run.  ``budgets`` counts amounts, ``keys`` new keys.
    """
    seen = budget_lines.where("date is not null").withColumn("run_date", seen_in("landed_at", first, last)).where("run_date is not null")
    per_run = seen.groupBy(*BUDGET_KEY, "run_date").agg(F.max(F.struct("version", "landed_at", "budget_eur")).alias("line"))
    in_turn = Window.partitionBy(*BUDGET_KEY).orderBy("run_date")
    current = per_run.withColumn("line", F.max("line").over(in_turn)).withColumn("earlier", F.lag("line").over(in_turn))
    amount = lambda line: F.coalesce(F.col(f"{line}.budget_eur"), F.lit(0.0))
    held = lambda line: F.col(f"{line}.budget_eur").isNotNull().cast("long")
    return current.groupBy("project_id", "run_date").agg(
        F.sum(amount("line") - amount("earlier")).alias("budget"), F.sum(held("line") - held("earlier")).alias("budgets"),
        F.count_if(F.col("earlier").isNull()).alias("keys"))


def landed_spend(expense_rows: DataFrame, projects: DataFrame, aliases: DataFrame, lookup: DataFrame, first: date, last: date) -> DataFrame:
    """Local spend that each run sees for the first time: ``project_id, run_date, spend, amounts, rows``; repeated rows count once."""
    tagged = tagged_expense_rows(expense_rows.distinct(), projects, aliases, lookup)
    seen = tagged.select(F.col("_resolved_id").alias("project_id"), month_end("year", "month").alias("date"),
                         parse_amount("amount_local").alias("amount"), seen_in("landed_at", first, last).alias("run_date"))
    return seen.where("date is not null and run_date is not null").groupBy("project_id", "run_date").agg(
        F.sum("amount").alias("spend"), F.count("amount").alias("amounts"), F.count(F.lit(1)).alias("rows"))


def publication_history(budget_lines: DataFrame, expense_rows: DataFrame, projects: DataFrame, aliases: DataFrame, lookup: DataFrame,
                        rate_responses: DataFrame, first: date = FIRST_RUN, last: date = LAST_RUN) -> DataFrame:
    """Each project's budget and actual EUR as of each run, its spend split into new and older rows."""
    spend = landed_spend(expense_rows, projects, aliases, lookup, first, last)
    totals = budget_changes(budget_lines, first, last).join(spend, ["project_id", "run_date"], "full")
    since = totals.groupBy("project_id").agg(F.min("run_date").alias("since"))
    every = since.select("project_id", F.explode(runs_from("since", last)).alias("run_date")).join(totals, ["project_id", "run_date"], "left")
    every = (every.join(projects.select("project_id", "currency"), "project_id")
             .join(rates_by_run(rate_responses, first, last), ["currency", "run_date"], "left"))
    in_turn = Window.partitionBy("project_id").orderBy("run_date")
    so_far = lambda name: F.coalesce(F.sum(name).over(in_turn), F.lit(0))
    before = lambda name: F.coalesce(F.sum(name).over(in_turn.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    value = lambda amounts, total: F.when(amounts > 0, total * F.col("rate"))
    out = every.select(
        "run_date", "project_id", F.when(so_far("budgets") > 0, so_far("budget")).alias("budget_eur"),
        value(so_far("amounts"), so_far("spend")).alias("actual_eur"),
        value(F.coalesce("amounts", F.lit(0)), F.col("spend")).alias("new_eur"), value(before("amounts"), before("spend")).alias("carried_eur"))
    return out.withColumn("prev_actual_eur", F.lag("actual_eur").over(in_turn))


# ---- reference SQL (DuckDB) -------------------------------------------------

_RUNS_SQL = """runs AS (
  SELECT last_day(m) AS run_date, CAST(m + INTERVAL 1 MONTH AS TIMESTAMP) AS until, CAST(m AS TIMESTAMP) AS since
  FROM generate_series(DATE '2022-01-01', DATE '2025-12-01', INTERVAL 1 MONTH) s(m)
)"""

PUBLICATION_HISTORY_SQL = f"""
WITH {SILVER_SQL.strip()},
{_RUNS_SQL},
run_rates AS (
  SELECT run_date, currency, arg_max(rate, (requested_at, response_id)) AS rate
  FROM runs JOIN rate_usable ON requested_at < until GROUP BY ALL
),
run_budgets AS (
  SELECT run_date, project_id, sum(budget_eur) AS budget_eur
  FROM (SELECT run_date, project_id, budget_eur
        FROM runs JOIN clean_budget_all ON landed_at < until WHERE date IS NOT NULL
        QUALIFY row_number() OVER (PARTITION BY run_date, project_id, date, department, category
          ORDER BY version DESC NULLS LAST, landed_at DESC, budget_eur DESC NULLS LAST) = 1)
  GROUP BY ALL
),
actuals AS (
  SELECT DISTINCT source_file, id, year, month, department, category, amount_text, source_eur, source_currency, landed_at,
         project_id, original_currency, amount_local
  FROM clean_expenses_all WHERE date IS NOT NULL
),
run_actuals AS (
  SELECT r.run_date, a.project_id, sum(amount_local * k.rate) AS actual_eur,
         sum(amount_local * k.rate) FILTER (landed_at >= since OR r.run_date = DATE '2022-01-31') AS new_eur,
         sum(amount_local * k.rate) FILTER (landed_at < since AND r.run_date > DATE '2022-01-31') AS carried_eur
  FROM runs r JOIN actuals a ON landed_at < until
  LEFT JOIN (SELECT run_date, currency, rate FROM run_rates
             UNION ALL SELECT run_date, 'EUR', 1.0 FROM runs
             WHERE run_date NOT IN (SELECT run_date FROM run_rates WHERE currency = 'EUR')) k
    ON k.run_date = r.run_date AND k.currency = a.original_currency
  GROUP BY ALL
)
SELECT run_date, project_id, budget_eur, actual_eur, new_eur, carried_eur,
       lag(actual_eur) OVER (PARTITION BY project_id ORDER BY run_date) AS prev_actual_eur
FROM run_budgets FULL JOIN run_actuals USING (run_date, project_id)
"""

STABLE_KEY_PUBLICATION_SQL = f"""
WITH {SILVER_SQL.strip()},
landed AS (
  SELECT department, country, category, project_id, landed_at FROM clean_budget_all
  UNION ALL SELECT department, country, category, project_id, landed_at FROM clean_expenses_all
),
members AS (
  SELECT 'department' AS dimension, department AS name, landed_at FROM landed
  UNION ALL SELECT 'country', country, landed_at FROM landed
  UNION ALL SELECT 'category', category, landed_at FROM landed
  UNION ALL SELECT 'project', project_id, landed_at FROM landed
),
firsts AS (
  SELECT dimension, name, greatest(last_day(CAST(min(landed_at) AS DATE)), DATE '2022-01-31') AS first_run
  FROM members GROUP BY dimension, name
)
SELECT dimension, CAST(row_number() OVER (PARTITION BY dimension ORDER BY first_run, name NULLS LAST) AS INTEGER) AS key,
       name, first_run
FROM firsts WHERE first_run <= DATE '2025-12-31'
"""
