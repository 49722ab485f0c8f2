"""Conform raw department and category spellings to one canonical spelling each.

A spelling's key is the text trimmed of surrounding blanks and Unicode
case-folded, so ``" medical"``, ``"MEDICAL"`` and ``"Medical"`` share a key.
The canonical spelling of a key is its most frequent exact spelling among the
budget lines (ties: smallest by code point).

Case folding is Python's ``str.casefold`` (full Unicode folding, which
Spark's ``lower`` does not do).  It runs in a vectorized pandas UDF over the
*distinct* spellings only, never over every row.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


BLANKS = " \t"


@F.pandas_udf(T.StringType())
def fold_key(text: pd.Series) -> pd.Series:
    """Trimmed, case-folded key of each spelling (null stays null)."""
    return text.map(lambda t: t.strip(BLANKS).casefold() if isinstance(t, str) else None)


def _canonical(budget_rows: DataFrame, field: str) -> DataFrame:
    """key -> canonical spelling for one field, from budget line counts."""
    counts = (budget_rows.filter(F.col(field).isNotNull()).groupBy(field)
              .agg(F.count(F.lit(1)).alias("_n")))
    keyed = counts.withColumn("_key", fold_key(F.col(field)))
    # Most frequent first, then the smallest text: the minimum of (-count, text).
    best = keyed.groupBy("_key").agg(
        F.min_by(F.col(field), F.struct((-F.col("_n")).alias("n"), F.col(field).alias("t"))).alias("_canon"))
    return best


def _spelling_map(spellings: DataFrame, field: str, canon: DataFrame) -> DataFrame:
    """distinct spelling -> canonical spelling (null when its key never occurs in budgets)."""
    distinct = spellings.select(field).distinct().withColumn("_key", fold_key(F.col(field)))
    return (distinct.join(canon, "_key", "left")
            .select(F.col(field).alias(f"_{field}_raw"), F.col("_canon").alias(f"canonical_{field}")))


def conform_category_labels(budget_rows: DataFrame, expense_rows: DataFrame) -> DataFrame:
    """One row per distinct raw (department, category) pair over both tables."""
    pairs = (budget_rows.select("department", "category")
             .unionByName(expense_rows.select("department", "category"))
             .groupBy("department", "category").agg(F.count(F.lit(1)).alias("n_rows")))
    out = pairs
    for field in ("department", "category"):
        mapping = _spelling_map(pairs, field, _canonical(budget_rows, field))
        out = out.join(mapping, out[field].eqNullSafe(mapping[f"_{field}_raw"]), "left") \
            .drop(f"_{field}_raw")
    both: Column = F.col("canonical_department").isNotNull() & F.col("canonical_category").isNotNull()
    return out.select("department", "category", "canonical_department", "canonical_category",
                      both.alias("mapped"), "n_rows")


# ---- reference SQL (DuckDB) -------------------------------------------------
# lower() equals case folding on ASCII text, which is all the spellings hold.

def _canon_sql(field: str) -> str:
    return f"""canon_{field} AS (
  SELECT lower(trim(v, ' \t')) AS k, arg_min(v, (-n, v)) AS canon
  FROM (SELECT {field} AS v, count(*) AS n FROM budget_rows WHERE {field} IS NOT NULL GROUP BY 1)
  GROUP BY 1
)"""


CONFORM_CATEGORY_LABELS_SQL = f"""
WITH {_canon_sql("department")}, {_canon_sql("category")},
pairs AS (
  SELECT department, category, count(*) AS n_rows
  FROM (SELECT department, category FROM budget_rows UNION ALL SELECT department, category FROM expense_rows)
  GROUP BY ALL
)
SELECT p.department, p.category, d.canon AS canonical_department, c.canon AS canonical_category,
       (d.canon IS NOT NULL AND c.canon IS NOT NULL) AS mapped, p.n_rows
FROM pairs p
LEFT JOIN canon_department d ON d.k = lower(trim(p.department, ' \t'))
LEFT JOIN canon_category c ON c.k = lower(trim(p.category, ' \t'))
"""
