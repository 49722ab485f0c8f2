"""Registered projects that an unknown file name probably means.

A project token is unknown when neither the registry nor a chain of aliases
leads it to a project; all rows of its files are dropped.  A typing error or two
away there is often a registered id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from budgetmart.operators.bronze import BUDGET_SUFFIX, EXPENSE_SUFFIX, file_token
from budgetmart.operators.joins import cut_lineage
from budgetmart.operators.registry import ALIAS_WALK_SQL

MAX_DISTANCE = 2
LOWER, UPPER = "abcdefghijklmnopqrstuvwxyz", "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def spelled(name: Column | str) -> Column:
    """An id as it is compared: no surrounding spaces, ASCII letters in upper case."""
    return F.translate(F.trim(name), LOWER, UPPER)


def with_deletions(text: Column, most: int) -> Column:
    """``text`` and every text that is left when up to ``most`` of its characters are deleted."""
    one_less = lambda t: F.when(F.length(t) > 0, F.transform(
        F.sequence(F.lit(1), F.length(t)),
        lambda i: F.concat(F.substring(t, F.lit(1), i - 1), F.substring(t, i + 1, F.length(t))))).otherwise(F.array())
    found = last = F.array(text)
    for _ in range(most):
        last = F.array_distinct(F.flatten(F.transform(last, one_less)))
        found = F.array_union(found, last)
    return found


def unknown_tokens(budget_rows: DataFrame, expense_rows: DataFrame, lookup: DataFrame) -> DataFrame:
    """Tokens that lead to no registered project, with their rows in each table."""
    none = F.lit(0).cast("long")
    count = lambda rows, suffix, name, other: (
        rows.groupBy(file_token("source_file", suffix).alias("token")).agg(F.count(F.lit(1)).alias(name)).withColumn(other, none))
    both = count(budget_rows, BUDGET_SUFFIX, "n_budget_rows", "n_expense_rows").unionByName(
        count(expense_rows, EXPENSE_SUFFIX, "n_expense_rows", "n_budget_rows"))
    return (both.where("token is not null").join(lookup.select("token"), "token", "left_anti").groupBy("token")
            .agg(F.sum("n_budget_rows").alias("n_budget_rows"), F.sum("n_expense_rows").alias("n_expense_rows")))


def suggest_project_aliases(budget_rows: DataFrame, expense_rows: DataFrame, projects: DataFrame, lookup: DataFrame,
                            max_distance: int = MAX_DISTANCE) -> DataFrame:
    """Every registered id within ``max_distance`` edits of each unknown token, and the rows an alias would bring back.

    Two texts at most k edits apart become equal when up to k characters are
    deleted from each.  So both sides are joined by what deletions leave of them,
    and only ids that meet there are compared; no token is held against the whole
    registry.  A token much longer than every id can't match and isn't looked up.
    """
    tokens = cut_lineage(unknown_tokens(budget_rows, expense_rows, lookup))
    ids = projects.where("project_id is not null").select("project_id", spelled("project_id").alias("id_text")).distinct()
    longest = ids.agg(F.max(F.length("id_text")).alias("n")).scalar()
    left = lambda text: F.explode(with_deletions(F.col(text), max_distance)).alias("left")
    asked = tokens.select("token", spelled("token").alias("token_text")).where(F.length("token_text") <= longest + max_distance)
    distance = F.levenshtein("token_text", "id_text")
    near = (asked.select("token", "token_text", left("token_text")).join(ids.select("project_id", "id_text", left("id_text")), "left")
            .select("token", "project_id", "token_text", "id_text").distinct()
            .select("token", "project_id", distance.cast("int").alias("distance")).where(F.col("distance") <= max_distance))
    return tokens.join(near, "token", "left").select("token", "project_id", "distance", "n_budget_rows", "n_expense_rows")


# ---- reference SQL (DuckDB) -------------------------------------------------

SUGGEST_PROJECT_ALIASES_SQL = f"""
WITH {ALIAS_WALK_SQL.strip()},
files AS (
  SELECT left(source_file, length(source_file) - 11) AS token, 1 AS budget, 0 AS expense
  FROM budget_rows WHERE source_file LIKE '%\\_budget.csv' ESCAPE '\\'
  UNION ALL
  SELECT left(source_file, length(source_file) - 3), 0, 1 FROM expense_rows WHERE source_file LIKE '%.db'
),
unknown AS (
  SELECT token, CAST(sum(budget) AS BIGINT) AS n_budget_rows, CAST(sum(expense) AS BIGINT) AS n_expense_rows
  FROM files WHERE token NOT IN (SELECT token FROM project_lookup WHERE token IS NOT NULL) GROUP BY token
),
near AS (
  SELECT DISTINCT token, project_id,
         CAST(levenshtein(upper(trim(token, ' ')), upper(trim(project_id, ' '))) AS INTEGER) AS distance
  FROM unknown, projects WHERE project_id IS NOT NULL
)
SELECT u.token, n.project_id, n.distance, u.n_budget_rows, u.n_expense_rows
FROM unknown u LEFT JOIN near n ON n.token = u.token AND n.distance <= 2
"""
