"""Bronze layer: raw rows of registered projects' files, tagged from the registry.

Rows arrive as one row per line of a budget CSV file and one row per row of an
expense database's ``expenses`` table, each carrying its ``source_file`` name
(see :mod:`budgetmart.sources` for readers of real landing folders).  A file
qualifies by a case-sensitive suffix; the rest of the name is the project
token, which must resolve through the registry.  Nothing is deduplicated.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetmart.functions.amounts import nan_to_null
from budgetmart.operators.registry import ALIAS_WALK_SQL, project_lookup, tag_with_registry

BUDGET_SUFFIX = "_budget.csv"
EXPENSE_SUFFIX = ".db"


def file_token(name: Column | str, suffix: str) -> Column:
    """The name without the suffix when it ends with it (case-sensitive), else null."""
    n = F.col(name) if isinstance(name, str) else name
    return F.when(n.endswith(F.lit(suffix)), n.substr(F.lit(1), F.length(n) - F.lit(len(suffix))))


def _tagged(rows: DataFrame, suffix: str, projects: DataFrame, aliases: DataFrame,
            lookup: DataFrame | None) -> DataFrame:
    tokened = rows.withColumn("_file_token", file_token("source_file", suffix)) \
                  .filter(F.col("_file_token").isNotNull())
    return tag_with_registry(tokened, "_file_token",
                             lookup if lookup is not None else project_lookup(projects, aliases))


def tagged_budget_lines(budget_rows: DataFrame, projects: DataFrame, aliases: DataFrame,
                        lookup: DataFrame | None = None) -> DataFrame:
    """Qualifying budget lines with the token and the resolved registry entry.

    Keeps every raw column plus ``_file_token``, ``_resolved_id``,
    ``_reg_country`` and ``_reg_currency``; shared by bronze, silver and the
    version queries.
    """
    return _tagged(budget_rows, BUDGET_SUFFIX, projects, aliases, lookup) \
        .withColumn("budget_eur", nan_to_null("budget_eur"))


def tagged_expense_rows(expense_rows: DataFrame, projects: DataFrame, aliases: DataFrame,
                        lookup: DataFrame | None = None) -> DataFrame:
    """Qualifying expense rows with the token and the resolved registry entry."""
    return _tagged(expense_rows, EXPENSE_SUFFIX, projects, aliases, lookup)


def ingest_budget_files(budget_rows: DataFrame, projects: DataFrame, aliases: DataFrame,
                        lookup: DataFrame | None = None) -> DataFrame:
    """Bronze budget: raw columns, ``project_id`` as written in the file name, registry country."""
    t = tagged_budget_lines(budget_rows, projects, aliases, lookup)
    return t.select("id", "year", "month", "department", "category", "budget_eur", "version",
                    F.col("_file_token").alias("project_id"), F.col("_reg_country").alias("country"))


def ingest_expense_files(expense_rows: DataFrame, projects: DataFrame, aliases: DataFrame,
                         lookup: DataFrame | None = None) -> DataFrame:
    """Bronze expenses: raw columns, token as ``project_id``, registry country and currency."""
    t = tagged_expense_rows(expense_rows, projects, aliases, lookup)
    return t.select("id", "year", "month", "department", "category", "amount_local", "amount_eur",
                    "currency", F.col("_file_token").alias("project_id"),
                    F.col("_reg_country").alias("country"),
                    F.col("_reg_currency").alias("original_currency"))


# ---- reference SQL (DuckDB) -------------------------------------------------

TAGGED_ROWS_SQL = ALIAS_WALK_SQL + """,
budget_tagged AS (
  SELECT b.*, CASE WHEN isnan(b.budget_eur) THEN NULL ELSE b.budget_eur END AS budget_value,
         l.token, l.project_id AS resolved_id, l.country AS reg_country
  FROM budget_rows b
  JOIN project_lookup l
    ON suffix(b.source_file, '_budget.csv')
   AND l.token = left(b.source_file, length(b.source_file) - 11)
),
expense_tagged AS (
  SELECT e.*, l.token, l.project_id AS resolved_id, l.country AS reg_country,
         l.currency AS reg_currency
  FROM expense_rows e
  JOIN project_lookup l
    ON suffix(e.source_file, '.db')
   AND l.token = left(e.source_file, length(e.source_file) - 3)
)"""

INGEST_BUDGET_FILES_SQL = f"""
WITH {TAGGED_ROWS_SQL.strip()}
SELECT id, year, month, department, category, budget_value AS budget_eur, version,
       token AS project_id, reg_country AS country
FROM budget_tagged
"""

INGEST_EXPENSE_FILES_SQL = f"""
WITH {TAGGED_ROWS_SQL.strip()}
SELECT id, year, month, department, category, amount_local, amount_eur, currency,
       token AS project_id, reg_country AS country, reg_currency AS original_currency
FROM expense_tagged
"""
