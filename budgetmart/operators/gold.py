"""Gold layer: every budget line next to every actual row of the same grain.

The grain is (date, project_id, country, department, category).  Keys match
null-safely and text must match exactly.  Repeated lines multiply, and rows
without a partner vanish -- the two anti-joins below list exactly those.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetmart.operators.joins import cut_lineage, null_safe_on
from budgetmart.operators.labels import fold_key
from budgetmart.operators.silver import SILVER_BUDGET_COLUMNS, SILVER_EXPENSE_COLUMNS, SILVER_SQL
from budgetmart.schemas import GRAIN

GOLD_COLUMNS = ["department", "category", "budget_eur", "project_id", "country", "date",
                "amount_local", "original_currency", "rate", "amount_eur"]


def budget_vs_actual(clean_budget: DataFrame, clean_expenses: DataFrame) -> DataFrame:
    """Inner, null-safe equi-join of the silver tables on the grain.

    Both sides are large, so this is a shuffle (sort-merge) join on the five
    keys; adaptive execution splits skewed keys.  Nothing is pre-aggregated:
    each matching pair is one gold row.
    """
    b = clean_budget.alias("b")
    e = clean_expenses.alias("e")
    joined = b.join(e, null_safe_on(b, e, GRAIN), "inner")
    return joined.select(*[b[c] for c in SILVER_BUDGET_COLUMNS],
                         e["amount_local"], e["original_currency"], e["rate"], e["amount_eur"])


def gold_grains(clean_budget: DataFrame, clean_expenses: DataFrame) -> DataFrame:
    """The distinct grains that gold holds, found without multiplying its rows."""
    budgeted, spent = (df.select(*GRAIN).distinct() for df in (clean_budget, clean_expenses))
    return budgeted.join(spent, null_safe_on(budgeted, spent, GRAIN), "left_semi")


def unmatched_expenses(clean_budget: DataFrame, clean_expenses: DataFrame) -> DataFrame:
    """Expense rows with no budget line on their grain (they vanish from gold)."""
    keys = clean_budget.select(*GRAIN).distinct()
    return clean_expenses.join(keys, null_safe_on(clean_expenses, keys, GRAIN), "left_anti") \
        .select(*SILVER_EXPENSE_COLUMNS)


def unspent_budget_lines(clean_budget: DataFrame, clean_expenses: DataFrame) -> DataFrame:
    """Budget lines with no expense row at all on their grain."""
    keys = clean_expenses.select(*GRAIN).distinct()
    return clean_budget.join(keys, null_safe_on(clean_budget, keys, GRAIN), "left_anti") \
        .select(*SILVER_BUDGET_COLUMNS)


def unmatched_spend_reasons(clean_budget: DataFrame, clean_expenses: DataFrame) -> DataFrame:
    """Why expense rows have no budget line, by project: row count, EUR and share of the project's rows.

    The budget is searched by ever looser keys, and the first that finds a line
    gives the reason: ``no_date``, ``no_budget`` (for the project), ``no_month``,
    ``spelling`` (department and category differ in case or outer blanks only),
    ``department`` (the category stands under another one) or ``not_budgeted``.
    Both tables are reduced to their distinct grains first.
    """
    spent = cut_lineage(clean_expenses.groupBy(*GRAIN).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum("amount_eur").alias("amount_eur")))
    budgeted = cut_lineage(clean_budget.select(*GRAIN).distinct())
    folded = lambda df: df.withColumns({name: fold_key(F.col(name)) for name in ("department", "category")})
    rows, lines = folded(spent.join(budgeted, null_safe_on(spent, budgeted, GRAIN), "left_anti")), folded(budgeted)
    tests = [("no_budget", ["project_id"]), ("no_month", ["project_id", "date"]),
             ("same_names", ["project_id", "date", "department", "category"]), ("same_category", ["project_id", "date", "category"])]
    for name, keys in tests:
        known = lines.select(*(F.col(key).alias(f"_{key}") for key in keys), F.lit(True).alias(name)).distinct()
        same = [rows[key].eqNullSafe(known[f"_{key}"]) for key in keys]
        rows = rows.join(known, same, "left").drop(*(f"_{key}" for key in keys))
    reason = (F.when(F.col("date").isNull(), "no_date").when(F.col("no_budget").isNull(), "no_budget")
              .when(F.col("no_month").isNull(), "no_month").when(F.col("same_names"), "spelling")
              .when(F.col("same_category") & F.col("category").isNotNull(), "department").otherwise("not_budgeted"))
    causes = rows.groupBy("project_id", reason.alias("reason")).agg(
        F.sum("n_rows").alias("n_rows"), F.sum("amount_eur").alias("amount_eur"))
    totals = spent.groupBy("project_id").agg(F.sum("n_rows").alias("all_rows"))
    return causes.join(totals, "project_id").select(
        "project_id", "reason", "n_rows", "amount_eur", (F.col("n_rows") / F.col("all_rows")).alias("share_rows"))


# ---- reference SQL (DuckDB) -------------------------------------------------

GRAIN_MATCH_SQL = """b.date IS NOT DISTINCT FROM e.date AND b.project_id IS NOT DISTINCT FROM e.project_id
 AND b.country IS NOT DISTINCT FROM e.country AND b.department IS NOT DISTINCT FROM e.department
 AND b.category IS NOT DISTINCT FROM e.category"""

GOLD_SQL = SILVER_SQL + f""",
gold AS (
  SELECT b.department, b.category, b.budget_eur, b.project_id, b.country, b.date,
         e.amount_local, e.original_currency, e.rate, e.amount_eur
  FROM clean_budget b JOIN clean_expenses e ON {GRAIN_MATCH_SQL}
)"""

BUDGET_VS_ACTUAL_SQL = f"WITH {GOLD_SQL.strip()}\nSELECT * FROM gold\n"

UNMATCHED_EXPENSES_SQL = f"""
WITH {SILVER_SQL.strip()}
SELECT e.* FROM clean_expenses e
WHERE NOT EXISTS (SELECT 1 FROM clean_budget b WHERE {GRAIN_MATCH_SQL})
"""

UNSPENT_BUDGET_LINES_SQL = f"""
WITH {SILVER_SQL.strip()}
SELECT b.* FROM clean_budget b
WHERE NOT EXISTS (SELECT 1 FROM clean_expenses e WHERE {GRAIN_MATCH_SQL})
"""

_FOLD_SQL = "lower(trim({x}, ' ' || chr(9)))"

UNMATCHED_SPEND_REASONS_SQL = f"""
WITH {SILVER_SQL.strip()},
b AS (SELECT *, {_FOLD_SQL.format(x='department')} AS d, {_FOLD_SQL.format(x='category')} AS c FROM clean_budget),
u AS (
  SELECT e.*, {_FOLD_SQL.format(x='department')} AS d, {_FOLD_SQL.format(x='category')} AS c
  FROM clean_expenses e WHERE NOT EXISTS (SELECT 1 FROM clean_budget b WHERE {GRAIN_MATCH_SQL})
),
judged AS (
  SELECT project_id, amount_eur,
    CASE WHEN date IS NULL THEN 'no_date'
         WHEN project_id NOT IN (SELECT project_id FROM b) THEN 'no_budget'
         WHEN NOT EXISTS (SELECT 1 FROM b WHERE b.project_id = u.project_id AND b.date = u.date) THEN 'no_month'
         WHEN EXISTS (SELECT 1 FROM b WHERE b.project_id = u.project_id AND b.date = u.date
                      AND b.d IS NOT DISTINCT FROM u.d AND b.c IS NOT DISTINCT FROM u.c) THEN 'spelling'
         WHEN EXISTS (SELECT 1 FROM b WHERE b.project_id = u.project_id AND b.date = u.date AND b.c = u.c) THEN 'department'
         ELSE 'not_budgeted' END AS reason
  FROM u
)
SELECT project_id, reason, count(*) AS n_rows, sum(amount_eur) AS amount_eur,
       count(*) / (SELECT count(*) FROM clean_expenses e WHERE e.project_id = judged.project_id) AS share_rows
FROM judged GROUP BY project_id, reason
"""
