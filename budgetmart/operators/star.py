"""Star schema over gold, plus a gap-free calendar and a long-format fact.

Dimensions number their distinct values 1..n in ascending order of the value
(code-point order, null last), so keys do not depend on file order.  Numbering
runs through :func:`number_in_order`, which never funnels a dimension through a
single task.  The fact joins each dimension back null-safely; dimensions are
broadcast after a size check.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from budgetmart.functions import calendar as cal
from budgetmart.operators.gold import GOLD_SQL
from budgetmart.operators.joins import broadcast_if_small, number_in_order
from budgetmart.operators.silver import SILVER_SQL

# (dimension table, value column in gold, key column)
NAMED_DIMENSIONS = [
    ("dim_department", "department", "department_id"),
    ("dim_country", "country", "country_id"),
    ("dim_category", "category", "category_id"),
    ("dim_project", "project_id", "project_id_numeric"),
]


def dim_date(gold: DataFrame) -> DataFrame:
    """One row per distinct non-null month-end of gold, with calendar attributes."""
    d = gold.select("date").filter(F.col("date").isNotNull()).distinct()
    return d.select(
        cal.date_id("date").alias("date_id"), "date",
        F.year("date").alias("year"), F.month("date").alias("month"),
        F.dayofmonth("date").alias("day"), F.year("date").alias("year_id"),
        cal.year_month_id("date").alias("month_id"),
        cal.month_name_full("date").alias("month_name"), cal.day_name_full("date").alias("day_name"),
        F.quarter("date").alias("quarter"), cal.is_weekend("date").alias("is_weekend"))


def dim_date_minimal(gold: DataFrame) -> DataFrame:
    """Only ``date_id`` and ``date`` for every month-end in gold."""
    d = gold.select("date").filter(F.col("date").isNotNull()).distinct()
    return d.select(cal.date_id("date").alias("date_id"), "date")


def named_dimension(gold: DataFrame, value_col: str, key_col: str) -> DataFrame:
    """Distinct values of one gold column (null is a member) numbered densely."""
    values = gold.select(value_col).distinct()
    return number_in_order(values, [value_col], key_col).select(value_col, key_col)


def dimensions(gold: DataFrame) -> dict[str, DataFrame]:
    """All five dimensions of the star schema, keyed by table name.

    The four text dimensions come from one pass over gold: every (dimension,
    value) pair is numbered in a single distributed sort, and each
    dimension's keys are shifted to start at 1 by subtracting its first
    number (a four-row table, broadcast).
    """
    members = gold.select(*(value_col for _, value_col, _ in NAMED_DIMENSIONS)).distinct()
    pairs = members.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("_d"), F.col(value_col).alias("_v"))
        for i, (_, value_col, _) in enumerate(NAMED_DIMENSIONS)])).alias("_kv"))
    values = pairs.select("_kv._d", "_kv._v").distinct()
    numbered = number_in_order(values, ["_d", "_v"], "_seq")
    first = numbered.groupBy("_d").agg(F.min("_seq").alias("_first"))
    keyed = numbered.join(F.broadcast(first), "_d").withColumn("_key", (F.col("_seq") - F.col("_first") + 1)
                                                               .cast("int"))
    dims = {"dim_date": dim_date(gold)}
    for i, (table, value_col, key_col) in enumerate(NAMED_DIMENSIONS):
        dims[table] = keyed.filter(F.col("_d") == i).select(F.col("_v").alias(value_col),
                                                            F.col("_key").alias(key_col))
    return dims


def fact_expenses(gold: DataFrame, dims: dict[str, DataFrame] | None = None) -> DataFrame:
    """One row per gold row: the five keys and the two EUR measures.

    ``date_id`` is computed from the date itself (the date dimension's key is
    the same function of it), which saves a join.
    """
    dims = dims or dimensions(gold)
    fact = gold.withColumn("date_id", cal.date_id("date"))
    sides = {table: dims[table].select(F.col(value_col).alias("_v"), key_col)
             for table, value_col, key_col in NAMED_DIMENSIONS}
    for table, value_col, key_col in NAMED_DIMENSIONS:
        d = broadcast_if_small(sides[table])
        fact = fact.join(d, fact[value_col].eqNullSafe(d["_v"]), "left").drop("_v")
    return fact.select("date_id", "department_id", "country_id", "category_id", "project_id_numeric",
                       "budget_eur", "amount_eur")


def dim_keyed_variant(gold: DataFrame) -> DataFrame:
    """Department, category and project as (dimension, key, name) rows in one table."""
    dims = dimensions(gold)
    parts = [dims[table].select(F.lit(name).alias("dimension"), F.col(key_col).alias("key"), F.col(value_col).alias("name"))
             for name, (table, value_col, key_col) in zip(("department", "country", "category", "project"), NAMED_DIMENSIONS, strict=True)
             if name != "country"]
    return reduce(DataFrame.unionByName, parts)


def date_bounds(clean_budget: DataFrame, clean_expenses: DataFrame) -> DataFrame:
    """Earliest and latest non-null month-end over both silver tables (one row)."""
    dates = clean_budget.select("date").unionByName(clean_expenses.select("date"))
    return dates.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def dim_calendar(clean_budget: DataFrame, clean_expenses: DataFrame) -> DataFrame:
    """Gap-free monthly calendar from the earliest to the latest dated row."""
    bounds = date_bounds(clean_budget, clean_expenses).filter(F.col("min_date").isNotNull())
    months = bounds.select(F.explode(F.sequence(F.trunc("min_date", "month"), F.trunc("max_date", "month"),
                                                F.expr("INTERVAL 1 MONTH"))).alias("m"))
    d = months.select(F.last_day("m").alias("date"))
    return d.select(
        cal.date_id("date").alias("date_key"), "date", F.year("date").alias("year"),
        F.month("date").alias("month_num"), cal.month_name_short("date").alias("month_name"),
        cal.month_name_full("date").alias("month_name_full"), F.quarter("date").alias("quarter"),
        cal.weekday_number("date").alias("day_of_week_num"),
        cal.day_name_full("date").alias("day_of_week_name"),
        F.dayofmonth("date").alias("day_of_month"), cal.iso_week("date").alias("week_of_year"),
        cal.year_month_id("date").alias("year_month_key"))


def fact_analysis(clean_budget: DataFrame, clean_expenses: DataFrame) -> DataFrame:
    """Long fact: every expense row ('Expense') and every budget line ('Budget')
    under one EUR measure, nulls as 0, unmatched rows kept."""
    def shape(df: DataFrame, record_type: str, measure: str) -> DataFrame:
        return df.select(
            cal.date_id("date").alias("date_key"), cal.year_month_id("date").alias("year_month_key"),
            "date", F.lit(record_type).alias("record_type"),
            F.coalesce(F.col(measure), F.lit(0.0)).alias("amount_eur_final"),
            "project_id", "country", "department", "category")
    return shape(clean_expenses, "Expense", "amount_eur").unionByName(
        shape(clean_budget, "Budget", "budget_eur"))


# ---- reference SQL (DuckDB) -------------------------------------------------

DATE_ID_SQL = "CAST(year({d}) * 10000 + month({d}) * 100 + day({d}) AS INTEGER)"
MONTH_ID_SQL = "CAST(year({d}) * 100 + month({d}) AS INTEGER)"

DIM_DATE_SQL = f"""
WITH {GOLD_SQL.strip()}
SELECT {DATE_ID_SQL.format(d='date')} AS date_id, date, CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month, CAST(day(date) AS INTEGER) AS day,
       CAST(year(date) AS INTEGER) AS year_id, {MONTH_ID_SQL.format(d='date')} AS month_id,
       strftime(date, '%B') AS month_name, strftime(date, '%A') AS day_name,
       CAST(quarter(date) AS INTEGER) AS quarter, isodow(date) IN (6, 7) AS is_weekend
FROM (SELECT DISTINCT date FROM gold WHERE date IS NOT NULL)
"""

DIM_DATE_MINIMAL_SQL = f"""
WITH {GOLD_SQL.strip()}
SELECT {DATE_ID_SQL.format(d='date')} AS date_id, date
FROM (SELECT DISTINCT date FROM gold WHERE date IS NOT NULL)
"""


def _named_dim_sql(value_col: str, key_col: str) -> str:
    return f"""
WITH {GOLD_SQL.strip()}
SELECT {value_col}, CAST(row_number() OVER (ORDER BY {value_col} ASC NULLS LAST) AS INTEGER) AS {key_col}
FROM (SELECT DISTINCT {value_col} FROM gold)
"""


DIM_DEPARTMENT_SQL = _named_dim_sql("department", "department_id")
DIM_COUNTRY_SQL = _named_dim_sql("country", "country_id")
DIM_CATEGORY_SQL = _named_dim_sql("category", "category_id")
DIM_PROJECT_SQL = _named_dim_sql("project_id", "project_id_numeric")

FACT_EXPENSES_SQL = f"""
WITH {GOLD_SQL.strip()},
dd AS (SELECT department, row_number() OVER (ORDER BY department NULLS LAST) AS k FROM (SELECT DISTINCT department FROM gold)),
dc AS (SELECT country, row_number() OVER (ORDER BY country NULLS LAST) AS k FROM (SELECT DISTINCT country FROM gold)),
dg AS (SELECT category, row_number() OVER (ORDER BY category NULLS LAST) AS k FROM (SELECT DISTINCT category FROM gold)),
dp AS (SELECT project_id, row_number() OVER (ORDER BY project_id NULLS LAST) AS k FROM (SELECT DISTINCT project_id FROM gold))
SELECT {DATE_ID_SQL.format(d='g.date')} AS date_id, CAST(dd.k AS INTEGER) AS department_id,
       CAST(dc.k AS INTEGER) AS country_id, CAST(dg.k AS INTEGER) AS category_id,
       CAST(dp.k AS INTEGER) AS project_id_numeric, g.budget_eur, g.amount_eur
FROM gold g
LEFT JOIN dd ON dd.department IS NOT DISTINCT FROM g.department
LEFT JOIN dc ON dc.country IS NOT DISTINCT FROM g.country
LEFT JOIN dg ON dg.category IS NOT DISTINCT FROM g.category
LEFT JOIN dp ON dp.project_id IS NOT DISTINCT FROM g.project_id
"""

DIM_KEYED_VARIANT_SQL = f"""
WITH {GOLD_SQL.strip()}
SELECT 'department' AS dimension, CAST(row_number() OVER (ORDER BY name NULLS LAST) AS INTEGER) AS key, name
FROM (SELECT DISTINCT department AS name FROM gold)
UNION ALL
SELECT 'category', CAST(row_number() OVER (ORDER BY name NULLS LAST) AS INTEGER), name
FROM (SELECT DISTINCT category AS name FROM gold)
UNION ALL
SELECT 'project', CAST(row_number() OVER (ORDER BY name NULLS LAST) AS INTEGER), name
FROM (SELECT DISTINCT project_id AS name FROM gold)
"""

DATE_BOUNDS_SQL = f"""
WITH {SILVER_SQL.strip()}
SELECT min(date) AS min_date, max(date) AS max_date
FROM (SELECT date FROM clean_budget UNION ALL SELECT date FROM clean_expenses)
"""

DIM_CALENDAR_SQL = f"""
WITH {SILVER_SQL.strip()},
b AS (SELECT min(date) AS lo, max(date) AS hi
      FROM (SELECT date FROM clean_budget UNION ALL SELECT date FROM clean_expenses)),
m AS (SELECT CAST(last_day(CAST(g AS DATE)) AS DATE) AS date
      FROM b, generate_series(CAST(date_trunc('month', lo) AS TIMESTAMP),
                              CAST(date_trunc('month', hi) AS TIMESTAMP), INTERVAL 1 MONTH) t(g)
      WHERE lo IS NOT NULL)
SELECT {DATE_ID_SQL.format(d='date')} AS date_key, date, CAST(year(date) AS INTEGER) AS year,
       CAST(month(date) AS INTEGER) AS month_num, strftime(date, '%b') AS month_name,
       strftime(date, '%B') AS month_name_full, CAST(quarter(date) AS INTEGER) AS quarter,
       CAST(isodow(date) - 1 AS INTEGER) AS day_of_week_num, strftime(date, '%A') AS day_of_week_name,
       CAST(day(date) AS INTEGER) AS day_of_month, CAST(weekofyear(date) AS INTEGER) AS week_of_year,
       {MONTH_ID_SQL.format(d='date')} AS year_month_key
FROM m
"""

FACT_ANALYSIS_SQL = f"""
WITH {SILVER_SQL.strip()}
SELECT {DATE_ID_SQL.format(d='date')} AS date_key, {MONTH_ID_SQL.format(d='date')} AS year_month_key,
       date, 'Expense' AS record_type, coalesce(amount_eur, 0.0) AS amount_eur_final,
       project_id, country, department, category
FROM clean_expenses
UNION ALL
SELECT {DATE_ID_SQL.format(d='date')}, {MONTH_ID_SQL.format(d='date')}, date, 'Budget',
       coalesce(budget_eur, 0.0), project_id, country, department, category
FROM clean_budget
"""
