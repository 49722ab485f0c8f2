"""Budget-versus-actual reporting: variances, roll-ups, running totals and spend shapes.

*Actuals* are silver expense rows with a date, where raw rows identical in
every column (a file landed twice) count once.  *Budgets* are the current
version of each budget line.  All sums skip nulls and are null when nothing
was summed; a variance treats a missing side as 0.

Every report aggregates per (project, month) or coarser before any join, so
the shuffles carry partial aggregates, never raw rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from budgetmart.operators.joins import broadcast_if_small
from budgetmart.operators.row_hash import ROW_HASH, with_row_hash
from budgetmart.operators.silver import expense_rows_prepared
from budgetmart.operators.versions import LATEST_VERSION_SQL

OPEN_PERIOD_START = "2025-07-31"


def actual_rows(expense_rows: DataFrame, projects: DataFrame, aliases: DataFrame,
                rates: DataFrame, lookup: DataFrame | None = None) -> DataFrame:
    """Distinct raw expense rows, prepared as silver, keeping only dated rows.

    Equal rows meet by a hash over all their columns, so one hot project still
    spreads over every reducer and the shuffle carries only the columns that a
    report reads.
    """
    prepared = expense_rows_prepared(with_row_hash(expense_rows), projects, aliases, rates, tuple(ROW_HASH), lookup)
    dated = prepared.filter(F.col("date").isNotNull())
    return dated.repartition(*ROW_HASH).dropDuplicates(ROW_HASH).drop(*ROW_HASH)


def monthly_actuals(actuals: DataFrame) -> DataFrame:
    """(project_id, date) -> actual_eur, n_rows, unconverted_rows."""
    return actuals.groupBy("project_id", "date").agg(
        F.sum("amount_eur").alias("actual_eur"),
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("amount_local").isNotNull() & F.col("amount_eur").isNull())
        .alias("unconverted_rows"))


def monthly_budgets(latest: DataFrame) -> DataFrame:
    return latest.groupBy("project_id", "date").agg(F.sum("budget_eur").alias("budget_eur"))


def variance(budget: str = "budget_eur", actual: str = "actual_eur"):
    return F.coalesce(F.col(budget), F.lit(0.0)) - F.coalesce(F.col(actual), F.lit(0.0))


def variance_by_project_month(latest: DataFrame, actuals: DataFrame, projects: DataFrame) -> DataFrame:
    """Budget, actual and variance per (project, month) present on either side."""
    joined = monthly_budgets(latest).join(monthly_actuals(actuals), ["project_id", "date"], "full")
    reg = projects.select("project_id", "country")
    return (joined.join(broadcast_if_small(reg), "project_id", "left")
            .select("project_id", "country", "date", "budget_eur", "actual_eur",
                    variance().alias("variance_eur"),
                    F.coalesce("unconverted_rows", F.lit(0)).cast("long").alias("unconverted_rows")))


def variance_by_department_month(latest: DataFrame, actuals: DataFrame, projects: DataFrame) -> DataFrame:
    """Budget, actual and variance per (project, department, month) present on either side.

    The drill-down grain of the monthly variance: a null department is its
    own group, matched null-safely between the two sides.
    """
    keys = ["project_id", "department", "date"]
    b = latest.groupBy(*keys).agg(F.sum("budget_eur").alias("budget_eur"))
    a = actuals.groupBy(*keys).agg(
        F.sum("amount_eur").alias("actual_eur"),
        F.count_if(F.col("amount_local").isNotNull() & F.col("amount_eur").isNull()).alias("unconverted_rows"))
    cond = None
    for k in keys:
        t = b[k].eqNullSafe(a[k])
        cond = t if cond is None else cond & t
    joined = b.join(a, cond, "full").select(*[F.coalesce(b[k], a[k]).alias(k) for k in keys],
                                             b["budget_eur"], a["actual_eur"], a["unconverted_rows"])
    reg = projects.select("project_id", "country")
    return (joined.join(broadcast_if_small(reg), "project_id", "left")
            .select("project_id", "country", "department", "date", "budget_eur", "actual_eur",
                    variance().alias("variance_eur"),
                    F.coalesce("unconverted_rows", F.lit(0)).cast("long").alias("unconverted_rows")))


def variance_rollup(latest: DataFrame, actuals: DataFrame) -> DataFrame:
    """Subtotals per (country, department, category), (country, department),
    country and overall, with ``level`` 3..0.

    Each side is pre-aggregated to the finest level, joined there, and rolled
    up with ``rollup``; ``grouping_id`` tells a subtotal from a null value.
    """
    keys = ["country", "department", "category"]
    b = latest.groupBy(*keys).agg(F.sum("budget_eur").alias("budget_eur"))
    a = actuals.groupBy(*keys).agg(F.sum("amount_eur").alias("actual_eur"))
    cond = None
    for k in keys:
        t = b[k].eqNullSafe(a[k])
        cond = t if cond is None else cond & t
    fine = b.join(a, cond, "full").select(
        *[F.coalesce(b[k], a[k]).alias(k) for k in keys],
        b["budget_eur"], a["actual_eur"])
    rolled = fine.rollup(*keys).agg(
        F.sum("budget_eur").alias("budget_eur"), F.sum("actual_eur").alias("actual_eur"),
        F.grouping_id(*keys).alias("_gid"))
    level = (F.when(F.col("_gid") == 0, 3).when(F.col("_gid") == 1, 2)
             .when(F.col("_gid") == 3, 1).otherwise(0))
    return rolled.select(level.cast("int").alias("level"), *keys, "budget_eur", "actual_eur",
                         variance().alias("variance_eur"))


def cumulative_spend_vs_budget(by_month: DataFrame) -> DataFrame:
    """Year-to-date budget, actuals and burn rate per (project, month)."""
    w = (Window.partitionBy("project_id", F.year("date")).orderBy("date")
         .rowsBetween(Window.unboundedPreceding, 0))
    ytd = (by_month
           .withColumn("ytd_budget_eur", F.sum(F.coalesce("budget_eur", F.lit(0.0))).over(w))
           .withColumn("ytd_actual_eur", F.sum(F.coalesce("actual_eur", F.lit(0.0))).over(w)))
    return ytd.select("project_id", "date", "ytd_budget_eur", "ytd_actual_eur",
                      F.when(F.col("ytd_budget_eur") != 0,
                             F.col("ytd_actual_eur") / F.col("ytd_budget_eur")).alias("burn_rate"))


def top_overspent_lines(latest: DataFrame, actuals: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` budget lines whose actuals exceed their budget by the most.

    Ranking is a top-k (``orderBy().limit()``), which Spark runs as a per-task
    top-k and a final merge, never a global sort.
    """
    keys = ["project_id", "date", "department", "category"]
    spent = (actuals.filter(F.col("amount_eur").isNotNull())
             .groupBy(*keys).agg(F.sum("amount_eur").alias("actual_eur")))
    lines = latest.select(*keys, "budget_eur")
    cond = None
    for c in keys:
        t = lines[c].eqNullSafe(spent[c])
        cond = t if cond is None else cond & t
    both = lines.join(spent, cond, "inner").select(*[lines[c] for c in keys], lines["budget_eur"],
                                                   spent["actual_eur"])
    over = both.withColumn("overspend_eur",
                           F.col("actual_eur") - F.coalesce("budget_eur", F.lit(0.0))) \
               .filter(F.col("overspend_eur") > 0)
    order = [F.col("overspend_eur").desc()] + [F.col(c).asc_nulls_last() for c in keys]
    top = over.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"),
                      *keys, "budget_eur", "actual_eur", "overspend_eur")


def monthly_spend_by_country(actuals: DataFrame) -> DataFrame:
    """Actual EUR, rows and active projects per (country, month)."""
    return actuals.groupBy("country", "date").agg(
        F.sum("amount_eur").alias("actual_eur"), F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("project_id").alias("n_projects"))


def category_spend_share(actuals: DataFrame) -> DataFrame:
    """Each (department, category)'s share of its project's EUR actuals."""
    per = actuals.groupBy("project_id", "department", "category").agg(
        F.sum("amount_eur").alias("actual_eur"))
    total = F.sum("actual_eur").over(Window.partitionBy("project_id"))
    return per.withColumn("_total", total).select(
        "project_id", "department", "category", "actual_eur",
        F.when(F.col("_total").isNotNull() & (F.col("_total") != 0),
               F.col("actual_eur") / F.col("_total")).alias("share"))


def month_over_month_change(actuals: DataFrame) -> DataFrame:
    """Change in a project's EUR actuals from the calendar month before (gaps not skipped)."""
    per = actuals.groupBy("project_id", "date").agg(F.sum("amount_eur").alias("actual_eur"))
    w = Window.partitionBy("project_id").orderBy("date")
    adjacent = F.lag("date").over(w) == F.last_day(F.add_months("date", -1))
    j = per.withColumn("prev_actual_eur", F.when(adjacent, F.lag("actual_eur").over(w)))
    return j.select("project_id", "date", "actual_eur", "prev_actual_eur",
                    (F.col("actual_eur") - F.col("prev_actual_eur")).alias("change_eur"),
                    F.when(F.col("prev_actual_eur") != 0,
                           (F.col("actual_eur") - F.col("prev_actual_eur")) / F.col("prev_actual_eur"))
                    .alias("change_pct"))


def rolling_three_month_spend(actuals: DataFrame) -> DataFrame:
    """EUR actuals over the month and the two calendar months before it."""
    per = actuals.groupBy("project_id", "date").agg(F.sum("amount_eur").alias("actual_eur"))
    month_index = F.year("date") * 12 + F.month("date")
    w = Window.partitionBy("project_id").orderBy(month_index).rangeBetween(-2, 0)
    return per.select("project_id", "date",
                      F.sum("actual_eur").over(w).alias("rolling_eur"),
                      F.count(F.lit(1)).over(w).cast("int").alias("months_present"))


def monthly_spend_pivot(actuals: DataFrame) -> DataFrame:
    """One row per (project, year) with EUR actuals in columns m01..m12.

    The month list is fixed, so the pivot needs no extra pass to find values.
    """
    months = list(range(1, 13))
    base = actuals.select("project_id", F.year("date").alias("year"), F.month("date").alias("m"),
                          "amount_eur")
    wide = base.groupBy("project_id", "year").pivot("m", months).agg(F.sum("amount_eur"))
    cols = [F.col(str(m)).alias(f"m{m:02d}") for m in months]
    total = F.aggregate(F.array(*[F.col(str(m)) for m in months]), F.lit(None).cast("double"),
                        lambda acc, x: F.when(x.isNull(), acc).otherwise(F.coalesce(acc, F.lit(0.0)) + x))
    return wide.select("project_id", "year", *cols, total.alias("total_eur"))


def currency_exposure(actuals: DataFrame) -> DataFrame:
    """Spend per booking currency, local and EUR, with each currency's share of EUR."""
    per = actuals.groupBy("original_currency").agg(
        F.sum("amount_local").alias("amount_local"), F.sum("amount_eur").alias("amount_eur"),
        F.sum(F.when(F.col("amount_eur").isNull(), F.col("amount_local"))).alias("unconverted_local"))
    total = F.sum("amount_eur").over(Window.partitionBy())
    return per.withColumn("_t", total).select(
        "original_currency", "amount_local", "amount_eur", "unconverted_local",
        F.when(F.col("_t") != 0, F.col("amount_eur") / F.col("_t")).alias("share_eur"))


def reporting_gaps(clean_budget: DataFrame, clean_expenses: DataFrame, latest: DataFrame,
                   period_end: str = OPEN_PERIOD_START) -> DataFrame:
    """Budgeted months of a project, before the open period, with no expense rows.

    ``gap_run`` counts consecutive gap months ending at each one: a
    gaps-and-islands window over the month index.
    """
    before = F.col("date") < F.lit(period_end).cast("date")
    budgeted = clean_budget.filter(F.col("date").isNotNull() & before).select("project_id", "date").distinct()
    reported = clean_expenses.filter(F.col("date").isNotNull()).select("project_id", "date").distinct()
    gaps = budgeted.join(reported, ["project_id", "date"], "left_anti")
    amounts = latest.groupBy("project_id", "date").agg(F.sum("budget_eur").alias("budget_eur"))
    month_index = F.year("date") * 12 + F.month("date")
    island = month_index - F.row_number().over(Window.partitionBy("project_id").orderBy("date"))
    g = gaps.withColumn("_island", island)
    run = F.row_number().over(Window.partitionBy("project_id", "_island").orderBy("date"))
    return (g.withColumn("gap_run", run.cast("int"))
            .join(amounts, ["project_id", "date"], "left")
            .select("project_id", "date", "budget_eur", "gap_run"))


def budget_coverage(latest: DataFrame, clean_expenses: DataFrame) -> DataFrame:
    """Per (project, year): budget lines, lines with any actual row, and their EUR."""
    keys = ["project_id", "date", "department", "category"]
    seen = clean_expenses.select(*keys).distinct().withColumn("_hit", F.lit(True))
    cond = None
    for c in keys:
        t = latest[c].eqNullSafe(seen[c])
        cond = t if cond is None else cond & t
    marked = latest.join(seen, cond, "left").select(*[latest[c] for c in keys], latest["budget_eur"],
                                                      F.coalesce(seen["_hit"], F.lit(False)).alias("covered"))
    agg = marked.groupBy("project_id", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("n_lines"), F.count_if("covered").alias("n_covered"),
        F.sum("budget_eur").alias("budget_eur"),
        F.coalesce(F.sum(F.when(F.col("covered"), F.col("budget_eur"))), F.lit(0.0))
        .alias("covered_budget_eur"))
    return agg.select("project_id", "year", "n_lines", "n_covered",
                      (F.col("n_covered") / F.col("n_lines")).alias("coverage"),
                      "budget_eur", "covered_budget_eur")


# ---- reference SQL (DuckDB) -------------------------------------------------

ACTUALS_SQL = LATEST_VERSION_SQL + """,
actual_rows AS (
  SELECT x.* FROM clean_expenses_all x
  JOIN (SELECT DISTINCT * FROM expense_rows) d
    ON x.source_file = d.source_file
   AND x.id IS NOT DISTINCT FROM d.id AND x.year IS NOT DISTINCT FROM d.year
   AND x.month IS NOT DISTINCT FROM d.month AND x.department IS NOT DISTINCT FROM d.department
   AND x.category IS NOT DISTINCT FROM d.category AND x.amount_text IS NOT DISTINCT FROM d.amount_local
   AND x.source_eur IS NOT DISTINCT FROM d.amount_eur AND x.source_currency IS NOT DISTINCT FROM d.currency
   AND x.landed_at = d.landed_at
  WHERE x.date IS NOT NULL
),
actuals AS (SELECT DISTINCT ON (source_file, id, year, month, department, category, amount_text,
                               source_eur, source_currency, landed_at) * FROM actual_rows),
monthly_actuals AS (
  SELECT project_id, date, sum(amount_eur) AS actual_eur, count(*) AS n_rows,
         count(*) FILTER (WHERE amount_local IS NOT NULL AND amount_eur IS NULL) AS unconverted_rows
  FROM actuals GROUP BY project_id, date
),
by_month AS (
  SELECT coalesce(b.project_id, a.project_id) AS project_id, coalesce(b.date, a.date) AS date,
         b.budget_eur, a.actual_eur, coalesce(a.unconverted_rows, 0) AS unconverted_rows
  FROM (SELECT project_id, date, sum(budget_eur) AS budget_eur FROM latest_budget_version GROUP BY ALL) b
  FULL JOIN monthly_actuals a ON a.project_id = b.project_id AND a.date = b.date
)"""

VARIANCE_BY_PROJECT_MONTH_SQL = f"""
WITH {ACTUALS_SQL.strip()}
SELECT m.project_id, p.country, m.date, m.budget_eur, m.actual_eur,
       coalesce(m.budget_eur, 0) - coalesce(m.actual_eur, 0) AS variance_eur,
       CAST(m.unconverted_rows AS BIGINT) AS unconverted_rows
FROM by_month m LEFT JOIN projects p ON p.project_id = m.project_id
"""

VARIANCE_BY_DEPARTMENT_MONTH_SQL = f"""
WITH {ACTUALS_SQL.strip()},
b AS (SELECT project_id, department, date, sum(budget_eur) AS budget_eur FROM latest_budget_version GROUP BY ALL),
a AS (SELECT project_id, department, date, sum(amount_eur) AS actual_eur,
             count(*) FILTER (WHERE amount_local IS NOT NULL AND amount_eur IS NULL) AS unconverted_rows
      FROM actuals GROUP BY ALL),
j AS (
  SELECT coalesce(b.project_id, a.project_id) AS project_id,
         CASE WHEN b.project_id IS NOT NULL THEN b.department ELSE a.department END AS department,
         coalesce(b.date, a.date) AS date, b.budget_eur, a.actual_eur, a.unconverted_rows
  FROM b FULL JOIN a ON b.project_id = a.project_id AND b.department IS NOT DISTINCT FROM a.department
   AND b.date = a.date
)
SELECT j.project_id, p.country, j.department, j.date, j.budget_eur, j.actual_eur,
       coalesce(j.budget_eur, 0) - coalesce(j.actual_eur, 0) AS variance_eur,
       CAST(coalesce(j.unconverted_rows, 0) AS BIGINT) AS unconverted_rows
FROM j LEFT JOIN projects p ON p.project_id = j.project_id
"""

VARIANCE_ROLLUP_SQL = f"""
WITH {ACTUALS_SQL.strip()},
b AS (SELECT country, department, category, sum(budget_eur) AS budget_eur FROM latest_budget_version GROUP BY ALL),
a AS (SELECT country, department, category, sum(amount_eur) AS actual_eur FROM actuals GROUP BY ALL),
f AS (
  SELECT CASE WHEN b.country IS NOT NULL OR a.country IS NULL THEN b.country ELSE a.country END AS country,
         CASE WHEN b.department IS NOT NULL OR a.department IS NULL THEN b.department ELSE a.department END AS department,
         CASE WHEN b.category IS NOT NULL OR a.category IS NULL THEN b.category ELSE a.category END AS category,
         b.budget_eur, a.actual_eur
  FROM b FULL JOIN a ON b.country IS NOT DISTINCT FROM a.country
   AND b.department IS NOT DISTINCT FROM a.department AND b.category IS NOT DISTINCT FROM a.category
)
SELECT CAST(CASE grouping(country, department, category) WHEN 0 THEN 3 WHEN 1 THEN 2 WHEN 3 THEN 1 ELSE 0 END
            AS INTEGER) AS level,
       country, department, category, sum(budget_eur) AS budget_eur, sum(actual_eur) AS actual_eur,
       coalesce(sum(budget_eur), 0) - coalesce(sum(actual_eur), 0) AS variance_eur
FROM f GROUP BY ROLLUP (country, department, category)
"""

CUMULATIVE_SPEND_VS_BUDGET_SQL = f"""
WITH {ACTUALS_SQL.strip()},
y AS (
  SELECT project_id, date,
         sum(coalesce(budget_eur, 0)) OVER w AS ytd_budget_eur,
         sum(coalesce(actual_eur, 0)) OVER w AS ytd_actual_eur
  FROM by_month
  WINDOW w AS (PARTITION BY project_id, year(date) ORDER BY date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT project_id, date, ytd_budget_eur, ytd_actual_eur,
       CASE WHEN ytd_budget_eur <> 0 THEN ytd_actual_eur / ytd_budget_eur END AS burn_rate
FROM y
"""

TOP_OVERSPENT_LINES_SQL = f"""
WITH {ACTUALS_SQL.strip()},
s AS (SELECT project_id, date, department, category, sum(amount_eur) AS actual_eur
      FROM actuals WHERE amount_eur IS NOT NULL GROUP BY ALL),
j AS (
  SELECT l.project_id, l.date, l.department, l.category, l.budget_eur, s.actual_eur,
         s.actual_eur - coalesce(l.budget_eur, 0) AS overspend_eur
  FROM latest_budget_version l JOIN s
    ON l.project_id = s.project_id AND l.date = s.date
   AND l.department IS NOT DISTINCT FROM s.department AND l.category IS NOT DISTINCT FROM s.category
)
SELECT CAST(row_number() OVER (ORDER BY overspend_eur DESC, project_id NULLS LAST, date NULLS LAST,
            department NULLS LAST, category NULLS LAST) AS INTEGER) AS rank,
       project_id, date, department, category, budget_eur, actual_eur, overspend_eur
FROM j WHERE overspend_eur > 0
ORDER BY rank LIMIT 10
"""

MONTHLY_SPEND_BY_COUNTRY_SQL = f"""
WITH {ACTUALS_SQL.strip()}
SELECT country, date, sum(amount_eur) AS actual_eur, count(*) AS n_rows,
       count(DISTINCT project_id) AS n_projects
FROM actuals GROUP BY country, date
"""

CATEGORY_SPEND_SHARE_SQL = f"""
WITH {ACTUALS_SQL.strip()},
p AS (SELECT project_id, department, category, sum(amount_eur) AS actual_eur FROM actuals GROUP BY ALL)
SELECT project_id, department, category, actual_eur,
       CASE WHEN sum(actual_eur) OVER (PARTITION BY project_id) <> 0
            THEN actual_eur / sum(actual_eur) OVER (PARTITION BY project_id) END AS share
FROM p
"""

MONTH_OVER_MONTH_CHANGE_SQL = f"""
WITH {ACTUALS_SQL.strip()},
p AS (SELECT project_id, date, sum(amount_eur) AS actual_eur FROM actuals GROUP BY ALL)
SELECT a.project_id, a.date, a.actual_eur, b.actual_eur AS prev_actual_eur,
       a.actual_eur - b.actual_eur AS change_eur,
       CASE WHEN b.actual_eur <> 0 THEN (a.actual_eur - b.actual_eur) / b.actual_eur END AS change_pct
FROM p a LEFT JOIN p b ON b.project_id = a.project_id
 AND b.date = CAST(last_day(a.date - INTERVAL 1 MONTH) AS DATE)
"""

ROLLING_THREE_MONTH_SPEND_SQL = f"""
WITH {ACTUALS_SQL.strip()},
p AS (SELECT project_id, date, sum(amount_eur) AS actual_eur FROM actuals GROUP BY ALL)
SELECT a.project_id, a.date, sum(b.actual_eur) AS rolling_eur, CAST(count(*) AS INTEGER) AS months_present
FROM p a JOIN p b ON b.project_id = a.project_id
 AND (year(b.date) * 12 + month(b.date)) BETWEEN (year(a.date) * 12 + month(a.date)) - 2
                                             AND (year(a.date) * 12 + month(a.date))
GROUP BY a.project_id, a.date
"""

MONTHLY_SPEND_PIVOT_SQL = f"""
WITH {ACTUALS_SQL.strip()}
SELECT project_id, CAST(year(date) AS INTEGER) AS year,
{",".join(f"  sum(amount_eur) FILTER (WHERE month(date) = {m}) AS m{m:02d}" for m in range(1, 13))},
  sum(amount_eur) AS total_eur
FROM actuals GROUP BY project_id, year(date)
"""

CURRENCY_EXPOSURE_SQL = f"""
WITH {ACTUALS_SQL.strip()},
p AS (SELECT original_currency, sum(amount_local) AS amount_local, sum(amount_eur) AS amount_eur,
             sum(amount_local) FILTER (WHERE amount_eur IS NULL) AS unconverted_local
      FROM actuals GROUP BY original_currency)
SELECT *, CASE WHEN sum(amount_eur) OVER () <> 0 THEN amount_eur / sum(amount_eur) OVER () END AS share_eur
FROM p
"""

REPORTING_GAPS_SQL = f"""
WITH {LATEST_VERSION_SQL.strip()},
bm AS (SELECT DISTINCT project_id, date FROM clean_budget WHERE date IS NOT NULL AND date < DATE '{OPEN_PERIOD_START}'),
em AS (SELECT DISTINCT project_id, date FROM clean_expenses WHERE date IS NOT NULL),
g AS (SELECT * FROM bm WHERE NOT EXISTS (SELECT 1 FROM em WHERE em.project_id = bm.project_id AND em.date = bm.date)),
i AS (SELECT *, year(date) * 12 + month(date) - row_number() OVER (PARTITION BY project_id ORDER BY date) AS isl FROM g)
SELECT i.project_id, i.date, l.budget_eur,
       CAST(row_number() OVER (PARTITION BY i.project_id, i.isl ORDER BY i.date) AS INTEGER) AS gap_run
FROM i LEFT JOIN (SELECT project_id, date, sum(budget_eur) AS budget_eur FROM latest_budget_version GROUP BY ALL) l
  ON l.project_id = i.project_id AND l.date = i.date
"""

BUDGET_COVERAGE_SQL = f"""
WITH {LATEST_VERSION_SQL.strip()},
m AS (
  SELECT l.*, EXISTS (SELECT 1 FROM clean_expenses e WHERE e.project_id = l.project_id AND e.date = l.date
                      AND e.department IS NOT DISTINCT FROM l.department
                      AND e.category IS NOT DISTINCT FROM l.category) AS covered
  FROM latest_budget_version l
)
SELECT project_id, CAST(year(date) AS INTEGER) AS year, count(*) AS n_lines,
       count(*) FILTER (WHERE covered) AS n_covered,
       count(*) FILTER (WHERE covered) / count(*) AS coverage, sum(budget_eur) AS budget_eur,
       coalesce(sum(budget_eur) FILTER (WHERE covered), 0.0) AS covered_budget_eur
FROM m GROUP BY project_id, year(date)
"""
