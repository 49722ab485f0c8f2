"""Silver layer: repaired project ids, month-end dates and EUR amounts.

The silver tables keep every qualifying raw row (repeats included): nothing
is deduplicated or summed here, so the gold join sees the files as they came.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetmart.functions.amounts import parse_amount
from budgetmart.functions.periods import month_end
from budgetmart.operators.bronze import TAGGED_ROWS_SQL, tagged_budget_lines, tagged_expense_rows
from budgetmart.operators.currency import USABLE_RATES_SQL, attach_rate, rate_table

SILVER_BUDGET_COLUMNS = ["department", "category", "budget_eur", "project_id", "country", "date"]
SILVER_EXPENSE_COLUMNS = ["department", "category", "amount_local", "project_id", "country",
                          "original_currency", "date", "rate", "amount_eur"]


def budget_lines_dated(budget_rows: DataFrame, projects: DataFrame, aliases: DataFrame,
                       lookup: DataFrame | None = None) -> DataFrame:
    """Qualifying budget lines with resolved ids and dates, keeping raw ``version``,
    ``landed_at``, ``source_file`` and ``id`` for the version-aware queries."""
    t = tagged_budget_lines(budget_rows, projects, aliases, lookup)
    return t.select("department", "category", "budget_eur",
                    F.col("_resolved_id").alias("project_id"), F.col("_reg_country").alias("country"),
                    month_end("year", "month").alias("date"),
                    "version", "landed_at", "source_file", "id", "year", "month")


def clean_budget(budget_rows: DataFrame, projects: DataFrame, aliases: DataFrame,
                 lookup: DataFrame | None = None) -> DataFrame:
    """Silver budget: ``department, category, budget_eur, project_id, country, date``."""
    return budget_lines_dated(budget_rows, projects, aliases, lookup).select(*SILVER_BUDGET_COLUMNS)


def expense_rows_prepared(expense_rows: DataFrame, projects: DataFrame, aliases: DataFrame,
                          rates: DataFrame, keep: tuple[str, ...] = (),
                          lookup: DataFrame | None = None) -> DataFrame:
    """Qualifying expense rows with resolved ids, dates, parsed amounts and rates.

    Keeps ``source_file``, ``id``, ``landed_at`` and the raw period and amount
    text next to the silver columns, for queries that need them, plus any
    ``keep`` columns of the input.
    """
    t = tagged_expense_rows(expense_rows, projects, aliases, lookup)
    prepared = t.select(
        "department", "category",
        parse_amount("amount_local").alias("amount_local"),
        F.col("_resolved_id").alias("project_id"), F.col("_reg_country").alias("country"),
        F.col("_reg_currency").alias("original_currency"),
        month_end("year", "month").alias("date"),
        "source_file", "id", "landed_at", "year", "month",
        F.col("amount_local").alias("amount_text"), *keep)
    with_rate = attach_rate(prepared, rates)
    return with_rate.withColumn("amount_eur", F.col("amount_local") * F.col("rate"))


def clean_expenses(expense_rows: DataFrame, projects: DataFrame, aliases: DataFrame,
                   rate_responses: DataFrame) -> DataFrame:
    """Silver expenses: registry currency, today's EUR rate and the recomputed EUR amount.

    The source ``amount_eur`` and ``currency`` are ignored: the registry and
    the rate table are authoritative.
    """
    prepared = expense_rows_prepared(expense_rows, projects, aliases, rate_table(rate_responses))
    return prepared.select(*SILVER_EXPENSE_COLUMNS)


def convert_by_row_rule(clean: DataFrame) -> DataFrame:
    """The per-row conversion rule: null amount -> null; EUR passes through;
    a currency with a rate is multiplied by it; any other currency -> null."""
    amount = F.col("amount_local")
    eur = (F.when(amount.isNull(), F.lit(None).cast("double"))
           .when(F.col("original_currency") == "EUR", amount)
           .when(F.col("rate").isNotNull(), amount * F.col("rate")))
    return clean.withColumn("amount_eur", eur).select(*SILVER_EXPENSE_COLUMNS)


def expenses_zero_filled(clean: DataFrame) -> DataFrame:
    """Analysis variant of silver expenses: converted by the row rule, missing amounts as 0,
    undated rows removed, ``original_currency`` dropped."""
    ruled = convert_by_row_rule(clean.filter(F.col("date").isNotNull()))
    return ruled.select(
        "department", "category", F.coalesce("amount_local", F.lit(0.0)).alias("amount_local"),
        "project_id", "country", "date", "rate",
        F.coalesce("amount_eur", F.lit(0.0)).alias("amount_eur"))


# ---- reference SQL (DuckDB) -------------------------------------------------

MONTH_END_SQL = """CASE WHEN {y} IS NOT NULL AND {y} BETWEEN 1 AND 9999
       AND regexp_full_match({m}, '[0-9]{{1,2}}') AND TRY_CAST({m} AS INTEGER) BETWEEN 1 AND 12
     THEN last_day(make_date({y}, TRY_CAST({m} AS INTEGER), 1)) END"""

AMOUNT_SQL = """CASE WHEN regexp_full_match({a}, '\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*')
     THEN TRY_CAST(trim({a}) AS DOUBLE) END"""

SILVER_SQL = TAGGED_ROWS_SQL + ",\n" + USABLE_RATES_SQL.strip() + f""",
clean_budget_all AS (
  SELECT department, category, budget_value AS budget_eur, resolved_id AS project_id,
         reg_country AS country,
         {MONTH_END_SQL.format(y='year', m='month')} AS date,
         version, landed_at, source_file, id
  FROM budget_tagged
),
clean_budget AS (
  SELECT department, category, budget_eur, project_id, country, date FROM clean_budget_all
),
clean_expenses_all AS (
  SELECT x.*, x.amount_local * r.rate AS amount_eur, r.rate
  FROM (
    SELECT department, category, {AMOUNT_SQL.format(a='amount_local')} AS amount_local,
           resolved_id AS project_id, reg_country AS country, reg_currency AS original_currency,
           {MONTH_END_SQL.format(y='year', m='month')} AS date,
           source_file, id, landed_at, year, month, amount_local AS amount_text, amount_eur AS source_eur,
           currency AS source_currency
    FROM expense_tagged
  ) x LEFT JOIN rate_table r ON r.currency = x.original_currency
),
clean_expenses AS (
  SELECT department, category, amount_local, project_id, country, original_currency, date, rate,
         amount_eur
  FROM clean_expenses_all
)"""

CLEAN_BUDGET_SQL = f"WITH {SILVER_SQL.strip()}\nSELECT * FROM clean_budget\n"
CLEAN_EXPENSES_SQL = f"WITH {SILVER_SQL.strip()}\nSELECT * FROM clean_expenses\n"

CONVERT_BY_ROW_RULE_SQL = f"""
WITH {SILVER_SQL.strip()}
SELECT department, category, amount_local, project_id, country, original_currency, date, rate,
       CASE WHEN amount_local IS NULL THEN NULL
            WHEN original_currency = 'EUR' THEN amount_local
            WHEN rate IS NOT NULL THEN amount_local * rate END AS amount_eur
FROM clean_expenses
"""

EXPENSES_ZERO_FILLED_SQL = f"""
WITH {SILVER_SQL.strip()}
SELECT department, category, coalesce(amount_local, 0.0) AS amount_local, project_id, country, date,
       rate,
       coalesce(CASE WHEN amount_local IS NULL THEN NULL
                     WHEN original_currency = 'EUR' THEN amount_local
                     WHEN rate IS NOT NULL THEN amount_local * rate END, 0.0) AS amount_eur
FROM clean_expenses WHERE date IS NOT NULL
"""
