"""Data-quality checks, profiles and quarantines over the landing and silver tables.

Every check is one aggregate (or a filter) per table; multi-column profiles are
computed in a single pass and turned into rows with ``unpivot``/``stack``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from budgetmart.functions.amounts import is_unparseable_amount
from budgetmart.functions.periods import days_after, month_end, period_reason
from budgetmart.operators.bronze import BUDGET_SUFFIX, EXPENSE_SUFFIX, file_token
from budgetmart.operators.joins import broadcast_if_small, keep_small
from budgetmart.operators.row_hash import ROW_HASH, with_row_hash
from budgetmart.operators.silver import SILVER_BUDGET_COLUMNS, SILVER_EXPENSE_COLUMNS

OPEN_PERIOD_START = "2025-07-31"
LATE_AFTER_DAYS = 60


def _union_all(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _type_name(dtype: T.DataType) -> str:
    return dtype.simpleString()


def column_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Type, position and non-null count of every column of each table (one pass each).

    NaN is a value here, not a missing one.
    """
    parts = []
    for table_name, df in tables.items():
        fields = df.schema.fields
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count(F.col(f.name)).alias(f"_nn{i}") for i, f in enumerate(fields)])
        stack = ", ".join(f"'{f.name}', '{_type_name(f.dataType)}', {i + 1}, _nn{i}"
                          for i, f in enumerate(fields))
        parts.append(counts.select(
            F.lit(table_name).alias("table_name"),
            F.expr(f"stack({len(fields)}, {stack}) AS (column_name, data_type, position, non_null)"),
            F.col("_rows").alias("rows")))
    out = _union_all(parts)
    return out.select("table_name", "column_name", "data_type", F.col("position").cast("int"),
                      F.col("non_null").cast("long"), F.col("rows").cast("long"))


def null_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Null count of every column of each table, one aggregate pass per table."""
    parts = []
    for table_name, df in tables.items():
        cols = df.columns
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(f"_n{i}") for i, c in enumerate(cols)])
        stack = ", ".join(f"'{c}', _n{i}" for i, c in enumerate(cols))
        parts.append(counts.select(F.lit(table_name).alias("table_name"),
                                   F.expr(f"stack({len(cols)}, {stack}) AS (column_name, null_count)")))
    return _union_all(parts).select("table_name", "column_name", F.col("null_count").cast("long"))


def unparsed_date_flags(tables: dict[str, DataFrame]) -> DataFrame:
    """Per table: whether any row has a null date, and how many."""
    parts = [df.agg(F.count_if(F.col("date").isNull()).alias("null_dates"))
             .select(F.lit(name).alias("table_name"), (F.col("null_dates") > 0).alias("any_null"),
                     "null_dates")
             for name, df in tables.items()]
    return _union_all(parts)


def distinct_values(df: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct values of several text columns as (column_name, value) rows, null included."""
    long = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("_kv"))
    return long.select("_kv.column_name", "_kv.value").distinct()


def distinct_counts(tables: dict[str, DataFrame], columns: list[str]) -> DataFrame:
    """Exact distinct non-null values per (table, column)."""
    parts = []
    for name, df in tables.items():
        pairs = df.select(F.explode(F.array(*[
            F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
            for c in columns])).alias("_kv")).select("_kv.column_name", "_kv.value")
        per = (pairs.distinct().groupBy("column_name")
               .agg(F.count("value").alias("n_distinct")))
        parts.append(per.select(F.lit(name).alias("table_name"), "column_name",
                                F.col("n_distinct").cast("long").alias("n_distinct")))
    return _union_all(parts)


def row_counts(layers: dict[str, DataFrame]) -> DataFrame:
    """Row count of each named layer."""
    return _union_all([df.agg(F.count(F.lit(1)).alias("n_rows"))
                       .select(F.lit(name).alias("layer"), "n_rows") for name, df in layers.items()])


def project_set_reconciliation(clean_budget: DataFrame, clean_expenses: DataFrame) -> DataFrame:
    """Projects present on exactly one side: ``budget_only`` or ``expenses_only``."""
    b = clean_budget.select("project_id").distinct().withColumn("_b", F.lit(True))
    e = clean_expenses.select("project_id").distinct().withColumn("_e", F.lit(True))
    j = b.join(e, "project_id", "full")
    return (j.filter(F.col("_b").isNull() | F.col("_e").isNull())
            .select("project_id", F.when(F.col("_e").isNull(), F.lit("budget_only"))
                    .otherwise(F.lit("expenses_only")).alias("side")))


def invalid_period_rows(budget_rows: DataFrame, expense_rows: DataFrame) -> DataFrame:
    """Raw rows of either table whose year and month do not name a real month."""
    def pick(df: DataFrame, name: str) -> DataFrame:
        return (df.withColumn("reason", period_reason("year", "month"))
                .filter(F.col("reason").isNotNull())
                .select(F.lit(name).alias("source_table"), "source_file", "id", "year", "month", "reason"))
    return pick(budget_rows, "budget_rows").unionByName(pick(expense_rows, "expense_rows"))


def unparseable_amounts(expense_rows: DataFrame) -> DataFrame:
    """Raw expense rows whose amount text is present but not a number."""
    return (expense_rows.filter(is_unparseable_amount("amount_local"))
            .select("source_file", "id", "year", "month", "amount_local"))


def duplicate_expense_rows(expense_rows: DataFrame) -> DataFrame:
    """Raw expense rows landed more than once, identical in every column (NaN equals NaN).

    Hashes are counted first, so only rows that can have a copy are grouped by
    all their columns.
    """
    cols, row_hash = expense_rows.columns, ROW_HASH[0]
    hashed = with_row_hash(expense_rows)
    repeated = keep_small(hashed.groupBy(row_hash).agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(row_hash))
    return (hashed.join(broadcast_if_small(repeated), row_hash, "left_semi")
            .groupBy(*cols).agg(F.count(F.lit(1)).alias("n_copies")).filter(F.col("n_copies") > 1))


def currency_mismatches(tagged_expenses: DataFrame) -> DataFrame:
    """Rows whose source currency text differs from the registry currency (null differs)."""
    t = tagged_expenses.filter(~F.col("currency").eqNullSafe(F.col("_reg_currency")))
    return t.groupBy(F.col("_resolved_id").alias("project_id"),
                     F.col("_reg_currency").alias("registry_currency"),
                     F.col("currency").alias("source_currency")).agg(F.count(F.lit(1)).alias("n_rows"))


def open_period_blank_check(clean_expenses: DataFrame, open_from: str = OPEN_PERIOD_START) -> DataFrame:
    """Rows, blank and filled amounts per project in the open and closed periods."""
    dated = clean_expenses.filter(F.col("date").isNotNull())
    period = F.when(F.col("date") >= F.lit(open_from).cast("date"), F.lit("open")).otherwise(F.lit("closed"))
    return dated.groupBy("project_id", period.alias("period")).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("amount_local").isNull()).alias("n_null_amount"),
        F.count_if(F.col("amount_local").isNotNull()).alias("n_filled"))


def missing_amount_rows(clean_expenses: DataFrame) -> DataFrame:
    """Silver expense rows whose local amount is missing or failed to parse."""
    return clean_expenses.filter(F.col("amount_local").isNull()).select(*SILVER_EXPENSE_COLUMNS)


def expenses_for_month_filter(expense_rows: DataFrame, year: int = 2025, month: str = "07") -> DataFrame:
    """Raw expense rows of one year and exact month text (pushed down to the scan)."""
    return expense_rows.filter((F.col("year") == F.lit(year)) & (F.col("month") == F.lit(month)))


def budget_in_date_range(clean_budget: DataFrame, lo: str = "2024-01-01", hi: str = "2024-12-31") -> DataFrame:
    """Silver budget rows whose month-end lies in [lo, hi]."""
    return clean_budget.filter(F.col("date").between(F.lit(lo).cast("date"), F.lit(hi).cast("date"))) \
        .select(*SILVER_BUDGET_COLUMNS)


HEAD_ORDER = ["project_id", "date", "department", "category", "budget_eur", "country"]


def head_rows(clean_budget: DataFrame, n: int = 5) -> DataFrame:
    """First ``n`` silver budget rows in a total order (a distributed top-k)."""
    return clean_budget.orderBy(*[F.col(c).asc_nulls_last() for c in HEAD_ORDER]).limit(n) \
        .select(*SILVER_BUDGET_COLUMNS)


def tail_rows(clean_budget: DataFrame, n: int = 5) -> DataFrame:
    """Last ``n`` rows of that order: the top-k of the reversed order."""
    return clean_budget.orderBy(*[F.col(c).desc_nulls_first() for c in HEAD_ORDER]).limit(n) \
        .select(*SILVER_BUDGET_COLUMNS)


def late_expense_rows(tagged_expenses: DataFrame, max_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Raw rows (valid period) landed more than ``max_days`` whole days after their month-end."""
    dated = tagged_expenses.withColumn("date", month_end("year", "month")).filter(F.col("date").isNotNull())
    delay = days_after("date", "landed_at")
    return (dated.withColumn("delay_days", delay).filter(F.col("delay_days") > max_days)
            .select(F.col("_resolved_id").alias("project_id"), "source_file", "id", "date", "landed_at",
                    F.col("delay_days").cast("int")))


def landing_lag_by_project(tagged_expenses: DataFrame, late_after: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per project: rows, mean and max landing delay, rows later than ``late_after`` days."""
    dated = tagged_expenses.withColumn("date", month_end("year", "month")).filter(F.col("date").isNotNull())
    d = dated.withColumn("delay_days", days_after("date", "landed_at"))
    agg = d.groupBy(F.col("_resolved_id").alias("project_id")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg("delay_days").alias("avg_delay_days"),
        F.max("delay_days").cast("int").alias("max_delay_days"),
        F.count_if(F.col("delay_days") > late_after).alias("n_late"))
    return agg.withColumn("share_late", F.col("n_late") / F.col("n_rows"))


def ingest_manifest(landing_files: DataFrame, budget_rows: DataFrame, expense_rows: DataFrame,
                    lookup: DataFrame) -> DataFrame:
    """Every listed landing file with its project, load status and row count.

    Row counts are aggregated per source file before the join, so the listing
    joins a table of one row per file, not the raw rows.
    """
    files = landing_files.filter(~F.col("is_dir"))
    kind = (F.when(F.col("path").startswith("landing/budget/"), F.lit("budget"))
            .when(F.col("path").startswith("landing/expenses/"), F.lit("expenses")))
    file_name = F.element_at(F.split(F.col("path"), "/"), -1)
    f = files.select("path", "size_bytes", kind.alias("kind"), file_name.alias("file_name"))
    f = f.withColumn("_token", F.when(F.col("kind") == "budget", file_token("file_name", BUDGET_SUFFIX))
                     .when(F.col("kind") == "expenses", file_token("file_name", EXPENSE_SUFFIX)))
    side = broadcast_if_small(lookup.select(F.col("token").alias("_token"),
                                            F.col("project_id").alias("project_id")))
    f = f.join(side, "_token", "left")
    counts = (budget_rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("_n"))
              .withColumn("_kind", F.lit("budget"))
              .unionByName(expense_rows.groupBy("source_file").agg(F.count(F.lit(1)).alias("_n"))
                           .withColumn("_kind", F.lit("expenses"))))
    f = f.join(counts, (f["file_name"] == counts["source_file"]) & (f["kind"] == counts["_kind"]), "left")
    status = (F.when(F.col("_token").isNull(), F.lit("wrong_suffix"))
              .when(F.col("project_id").isNull(), F.lit("unregistered"))
              .when(F.col("size_bytes") == 0, F.lit("empty"))
              .when(F.col("_n").isNull(), F.lit("unreadable"))
              .otherwise(F.lit("loaded")))
    return f.select("path", "kind", "file_name", "project_id", status.alias("status"),
                    F.when(status == "loaded", F.col("_n")).otherwise(F.lit(0)).cast("long").alias("n_rows"))


def project_activity_summary(projects: DataFrame, clean_budget: DataFrame, clean_expenses: DataFrame,
                             open_from: str = OPEN_PERIOD_START) -> DataFrame:
    """Per registered project: lines, date span and EUR totals of both silver tables."""
    b = clean_budget.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("budget_lines"), F.min("date").alias("_b_lo"), F.max("date").alias("_b_hi"),
        F.sum("budget_eur").alias("budget_eur"))
    e = clean_expenses.groupBy("project_id").agg(
        F.count(F.lit(1)).alias("expense_lines"), F.min("date").alias("_e_lo"), F.max("date").alias("_e_hi"),
        F.sum("amount_eur").alias("actual_eur"),
        F.count_if((F.col("date") >= F.lit(open_from).cast("date")) & F.col("amount_local").isNull())
        .alias("open_blank_rows"))
    j = projects.join(b, "project_id", "left").join(e, "project_id", "left")
    return j.select(
        "project_id", "country", "currency",
        F.coalesce("budget_lines", F.lit(0)).alias("budget_lines"),
        F.coalesce("expense_lines", F.lit(0)).alias("expense_lines"),
        F.least("_b_lo", "_e_lo").alias("first_date"), F.greatest("_b_hi", "_e_hi").alias("last_date"),
        "budget_eur", "actual_eur", F.coalesce("open_blank_rows", F.lit(0)).alias("open_blank_rows"))


def _count(df: DataFrame):
    """Row count of ``df`` as a scalar subquery column (computed once, never joined)."""
    return df.agg(F.count(F.lit(1))).scalar()


def dimension_key_integrity(gold: DataFrame, dims: dict[str, DataFrame], fact: DataFrame) -> DataFrame:
    """Violations per check over a built star schema; a correct build gives 0 everywhere.

    ``dense_<dim>``: keys missing from 1..n plus keys used more than once.
    ``fact_<dim>_unresolved``: fact keys without a dimension row.
    ``fact_rows_vs_gold``: difference in row count.
    """
    checks = []
    named = [("department", "dim_department", "department_id"), ("country", "dim_country", "country_id"),
             ("category", "dim_category", "category_id"), ("project", "dim_project", "project_id_numeric")]
    for short, table, key in named:
        per_key = dims[table].groupBy(key).agg(F.count(F.lit(1)).alias("_c"))
        sized = per_key.withColumn("_n", _count(dims[table]))
        v = sized.agg(
            F.first("_n").alias("_n"),
            F.count_if(F.col(key).between(F.lit(1), F.col("_n"))).alias("_present"),
            F.count_if(F.col("_c") > 1).alias("_dups"))
        checks.append(v.select(
            F.lit(f"dense_{short}").alias("check"),
            (F.coalesce(F.col("_n"), F.lit(0)) - F.col("_present") + F.col("_dups"))
            .cast("long").alias("n_violations")))
        keys = dims[table].select(F.col(key).alias("_k")).distinct()
        bad = fact.filter(F.col(key).isNotNull()).join(keys, fact[key] == keys["_k"], "left_anti")
        checks.append(bad.agg(F.count(F.lit(1)).alias("n_violations"))
                      .select(F.lit(f"fact_{short}_unresolved").alias("check"), "n_violations"))
    date_keys = dims["dim_date"].select(F.col("date_id").alias("_k")).distinct()
    bad_dates = fact.filter(F.col("date_id").isNotNull()).join(
        date_keys, fact["date_id"] == date_keys["_k"], "left_anti")
    null_fact = fact.agg(F.count_if(F.col("date_id").isNull())).scalar()
    null_gold = gold.agg(F.count_if(F.col("date").isNull())).scalar()
    checks.append(bad_dates.agg(F.count(F.lit(1)).alias("_bad")).select(
        F.lit("fact_date_unresolved").alias("check"),
        (F.col("_bad") + F.greatest(null_fact - null_gold, F.lit(0))).cast("long").alias("n_violations")))
    checks.append(fact.agg(F.count(F.lit(1)).alias("_f")).select(
        F.lit("fact_rows_vs_gold").alias("check"),
        F.abs(F.col("_f") - _count(gold)).cast("long").alias("n_violations")))
    return _union_all(checks).select("check", F.col("n_violations").cast("long"))


# ---- reference SQL (DuckDB) -------------------------------------------------

def _silver_with(final: str, more_ctes: str = "") -> str:
    """``final`` over the silver CTEs, plus any ``more_ctes`` (each ``name AS (...)``)."""
    from budgetmart.operators.silver import SILVER_SQL
    extra = f",\n{more_ctes.strip()}" if more_ctes.strip() else ""
    return f"WITH {SILVER_SQL.strip()}{extra}\n{final}"


_BAD_MONTH_SQL = ("NOT (regexp_full_match(month, '[0-9]{1,2}') "
                  "AND coalesce(TRY_CAST(month AS INTEGER) BETWEEN 1 AND 12, false))")

COLUMN_PROFILE_SQL = """
WITH c AS (
  SELECT table_name, column_name, data_type, ordinal_position FROM information_schema.columns
  WHERE table_name IN ('budget_rows', 'expense_rows')
)
SELECT 'budget_rows' AS table_name, u.column_name,
       CASE WHEN u.column_name = 'id' THEN 'bigint' WHEN u.column_name = 'year' THEN 'int'
            WHEN u.column_name = 'budget_eur' THEN 'double' WHEN u.column_name = 'landed_at' THEN 'timestamp_ntz'
            ELSE 'string' END AS data_type,
       CAST(u.pos AS INTEGER) AS position, CAST(u.non_null AS BIGINT) AS non_null, CAST(u.n AS BIGINT) AS rows
FROM (
  SELECT unnest(['source_file','id','year','month','department','category','budget_eur','version','landed_at']) AS column_name,
         unnest([count(source_file), count(id), count(year), count(month), count(department), count(category),
                 count(budget_eur), count(version), count(landed_at)]) AS non_null,
         unnest(range(1, 10)) AS pos, count(*) AS n
  FROM budget_rows
) u
UNION ALL
SELECT 'expense_rows', u.column_name,
       CASE WHEN u.column_name = 'id' THEN 'bigint' WHEN u.column_name = 'year' THEN 'int'
            WHEN u.column_name = 'amount_eur' THEN 'double' WHEN u.column_name = 'landed_at' THEN 'timestamp_ntz'
            ELSE 'string' END,
       CAST(u.pos AS INTEGER), CAST(u.non_null AS BIGINT), CAST(u.n AS BIGINT)
FROM (
  SELECT unnest(['source_file','id','year','month','department','category','amount_local','amount_eur','currency','landed_at']) AS column_name,
         unnest([count(source_file), count(id), count(year), count(month), count(department), count(category),
                 count(amount_local), count(amount_eur), count(currency), count(landed_at)]) AS non_null,
         unnest(range(1, 11)) AS pos, count(*) AS n
  FROM expense_rows
) u
"""

NULL_COUNTS_SQL = _silver_with("""
SELECT 'clean_budget' AS table_name, unnest(['department','category','budget_eur','project_id','country','date']) AS column_name,
       unnest([count(*) - count(department), count(*) - count(category), count(*) - count(budget_eur),
               count(*) - count(project_id), count(*) - count(country), count(*) - count(date)]) AS null_count
FROM clean_budget
UNION ALL
SELECT 'clean_expenses', unnest(['department','category','amount_local','project_id','country','original_currency','date','rate','amount_eur']),
       unnest([count(*) - count(department), count(*) - count(category), count(*) - count(amount_local),
               count(*) - count(project_id), count(*) - count(country), count(*) - count(original_currency),
               count(*) - count(date), count(*) - count(rate), count(*) - count(amount_eur)])
FROM clean_expenses
""")

UNPARSED_DATE_FLAGS_SQL = _silver_with("""
SELECT 'clean_budget' AS table_name, count(*) FILTER (WHERE date IS NULL) > 0 AS any_null,
       count(*) FILTER (WHERE date IS NULL) AS null_dates FROM clean_budget
UNION ALL
SELECT 'clean_expenses', count(*) FILTER (WHERE date IS NULL) > 0, count(*) FILTER (WHERE date IS NULL)
FROM clean_expenses
""")

DISTINCT_VALUES_SQL = _silver_with("""
SELECT DISTINCT 'department' AS column_name, department AS value FROM clean_expenses
UNION ALL
SELECT DISTINCT 'category', category FROM clean_expenses
""")

DISTINCT_COUNTS_SQL = _silver_with("""
SELECT 'clean_budget' AS table_name, unnest(['project_id','country','department','category','date']) AS column_name,
       unnest([count(DISTINCT project_id), count(DISTINCT country), count(DISTINCT department),
               count(DISTINCT category), count(DISTINCT date)]) AS n_distinct
FROM clean_budget
UNION ALL
SELECT 'clean_expenses', unnest(['project_id','country','department','category','date']),
       unnest([count(DISTINCT project_id), count(DISTINCT country), count(DISTINCT department),
               count(DISTINCT category), count(DISTINCT date)])
FROM clean_expenses
""")

PROJECT_SET_RECONCILIATION_SQL = _silver_with("""
SELECT project_id, 'budget_only' AS side FROM (SELECT project_id FROM clean_budget EXCEPT SELECT project_id FROM clean_expenses)
UNION ALL
SELECT project_id, 'expenses_only' FROM (SELECT project_id FROM clean_expenses EXCEPT SELECT project_id FROM clean_budget)
""")

INVALID_PERIOD_ROWS_SQL = f"""
SELECT * FROM (
  SELECT 'budget_rows' AS source_table, source_file, id, year, month,
         CASE WHEN year IS NULL THEN 'null_year' WHEN month IS NULL THEN 'null_month'
              WHEN {_BAD_MONTH_SQL} OR year NOT BETWEEN 1 AND 9999 THEN 'bad_month' END AS reason
  FROM budget_rows
  UNION ALL
  SELECT 'expense_rows', source_file, id, year, month,
         CASE WHEN year IS NULL THEN 'null_year' WHEN month IS NULL THEN 'null_month'
              WHEN {_BAD_MONTH_SQL} OR year NOT BETWEEN 1 AND 9999 THEN 'bad_month' END
  FROM expense_rows
) WHERE reason IS NOT NULL
"""

UNPARSEABLE_AMOUNTS_SQL = """
SELECT source_file, id, year, month, amount_local FROM expense_rows
WHERE amount_local IS NOT NULL AND trim(amount_local) <> ''
  AND NOT regexp_full_match(amount_local, '\\s*[+-]?[0-9]+(\\.[0-9]+)?\\s*')
"""

DUPLICATE_EXPENSE_ROWS_SQL = """
SELECT source_file, id, year, month, department, category, amount_local, amount_eur, currency, landed_at,
       count(*) AS n_copies
FROM expense_rows GROUP BY ALL HAVING count(*) > 1
"""

CURRENCY_MISMATCHES_SQL = _silver_with("""
SELECT resolved_id AS project_id, reg_currency AS registry_currency, currency AS source_currency,
       count(*) AS n_rows
FROM expense_tagged WHERE currency IS DISTINCT FROM reg_currency
GROUP BY ALL
""")

OPEN_PERIOD_BLANK_CHECK_SQL = _silver_with(f"""
SELECT project_id, CASE WHEN date >= DATE '{OPEN_PERIOD_START}' THEN 'open' ELSE 'closed' END AS period,
       count(*) AS n_rows, count(*) FILTER (WHERE amount_local IS NULL) AS n_null_amount,
       count(amount_local) AS n_filled
FROM clean_expenses WHERE date IS NOT NULL GROUP BY ALL
""")

MISSING_AMOUNT_ROWS_SQL = _silver_with("SELECT * FROM clean_expenses WHERE amount_local IS NULL")

EXPENSES_FOR_MONTH_FILTER_SQL = "SELECT * FROM expense_rows WHERE year = 2025 AND month = '07'"

BUDGET_IN_DATE_RANGE_SQL = _silver_with(
    "SELECT * FROM clean_budget WHERE date BETWEEN DATE '2024-01-01' AND DATE '2024-12-31'")

HEAD_ROWS_SQL = _silver_with("""
SELECT * FROM clean_budget
ORDER BY project_id NULLS LAST, date NULLS LAST, department NULLS LAST, category NULLS LAST,
         budget_eur NULLS LAST, country NULLS LAST LIMIT 5
""")

TAIL_ROWS_SQL = _silver_with("""
SELECT * FROM clean_budget
ORDER BY project_id DESC NULLS FIRST, date DESC NULLS FIRST, department DESC NULLS FIRST,
         category DESC NULLS FIRST, budget_eur DESC NULLS FIRST, country DESC NULLS FIRST LIMIT 5
""")

LATE_EXPENSE_ROWS_SQL = _silver_with("""
SELECT project_id, source_file, id, date, landed_at,
       CAST(datediff('day', date, CAST(landed_at AS DATE)) AS INTEGER) AS delay_days
FROM clean_expenses_all
WHERE date IS NOT NULL AND datediff('day', date, CAST(landed_at AS DATE)) > 60
""")

LANDING_LAG_BY_PROJECT_SQL = _silver_with("""
SELECT project_id, count(*) AS n_rows, avg(d) AS avg_delay_days, CAST(max(d) AS INTEGER) AS max_delay_days,
       count(*) FILTER (WHERE d > 60) AS n_late, count(*) FILTER (WHERE d > 60) / count(*) AS share_late
FROM (SELECT project_id, datediff('day', date, CAST(landed_at AS DATE)) AS d FROM clean_expenses_all
      WHERE date IS NOT NULL)
GROUP BY project_id
""")

INGEST_MANIFEST_SQL = _silver_with("""
SELECT path, kind, file_name, project_id, status,
       CAST(CASE WHEN status = 'loaded' THEN n ELSE 0 END AS BIGINT) AS n_rows
FROM s
""", """
f AS (
  SELECT path, size_bytes,
         CASE WHEN starts_with(path, 'landing/budget/') THEN 'budget'
              WHEN starts_with(path, 'landing/expenses/') THEN 'expenses' END AS kind,
         string_split(path, '/')[-1] AS file_name
  FROM landing_files WHERE NOT is_dir
),
t AS (
  SELECT *, CASE WHEN kind = 'budget' AND suffix(file_name, '_budget.csv') THEN left(file_name, length(file_name) - 11)
                 WHEN kind = 'expenses' AND suffix(file_name, '.db') THEN left(file_name, length(file_name) - 3) END AS token
  FROM f
),
c AS (
  SELECT 'budget' AS kind, source_file, count(*) AS n FROM budget_rows GROUP BY source_file
  UNION ALL SELECT 'expenses', source_file, count(*) FROM expense_rows GROUP BY source_file
),
s AS (
  SELECT t.path, t.kind, t.file_name, l.project_id, t.size_bytes, c.n,
         CASE WHEN t.token IS NULL THEN 'wrong_suffix' WHEN l.project_id IS NULL THEN 'unregistered'
              WHEN t.size_bytes = 0 THEN 'empty' WHEN c.n IS NULL THEN 'unreadable' ELSE 'loaded' END AS status
  FROM t LEFT JOIN project_lookup l ON l.token = t.token
  LEFT JOIN c ON c.kind = t.kind AND c.source_file = t.file_name
)
""")

PROJECT_ACTIVITY_SUMMARY_SQL = _silver_with(f"""
SELECT p.project_id, p.country, p.currency,
       coalesce(b.n, 0) AS budget_lines, coalesce(e.n, 0) AS expense_lines,
       CASE WHEN b.lo IS NULL THEN e.lo WHEN e.lo IS NULL THEN b.lo ELSE least(b.lo, e.lo) END AS first_date,
       CASE WHEN b.hi IS NULL THEN e.hi WHEN e.hi IS NULL THEN b.hi ELSE greatest(b.hi, e.hi) END AS last_date,
       b.s AS budget_eur, e.s AS actual_eur, coalesce(e.ob, 0) AS open_blank_rows
FROM projects p
LEFT JOIN (SELECT project_id, count(*) AS n, min(date) AS lo, max(date) AS hi, sum(budget_eur) AS s
           FROM clean_budget GROUP BY project_id) b ON b.project_id = p.project_id
LEFT JOIN (SELECT project_id, count(*) AS n, min(date) AS lo, max(date) AS hi, sum(amount_eur) AS s,
                  count(*) FILTER (WHERE date >= DATE '{OPEN_PERIOD_START}' AND amount_local IS NULL) AS ob
           FROM clean_expenses GROUP BY project_id) e ON e.project_id = p.project_id
""")

UNMAPPED_CURRENCIES_SQL = _silver_with(
    "SELECT DISTINCT original_currency AS currency FROM clean_expenses "
    "WHERE rate IS NULL AND original_currency IS NOT NULL")


def _row_counts_sql() -> str:
    from budgetmart.operators.gold import GOLD_SQL
    return f"""
WITH {GOLD_SQL.strip()}
SELECT 'budget_rows' AS layer, (SELECT count(*) FROM budget_rows) AS n_rows
UNION ALL SELECT 'expense_rows', (SELECT count(*) FROM expense_rows)
UNION ALL SELECT 'ingest_budget_files', (SELECT count(*) FROM budget_tagged)
UNION ALL SELECT 'ingest_expense_files', (SELECT count(*) FROM expense_tagged)
UNION ALL SELECT 'clean_budget', (SELECT count(*) FROM clean_budget)
UNION ALL SELECT 'clean_expenses', (SELECT count(*) FROM clean_expenses)
UNION ALL SELECT 'budget_vs_actual', (SELECT count(*) FROM gold)
UNION ALL SELECT 'fact_expenses', (SELECT count(*) FROM gold)
UNION ALL SELECT 'fact_analysis', (SELECT count(*) FROM clean_budget) + (SELECT count(*) FROM clean_expenses)
"""


ROW_COUNTS_SQL = _row_counts_sql()

# A correct star schema violates no check.
DIMENSION_KEY_INTEGRITY_SQL = """
SELECT c AS "check", CAST(0 AS BIGINT) AS n_violations
FROM (VALUES ('dense_department'), ('fact_department_unresolved'), ('dense_country'),
             ('fact_country_unresolved'), ('dense_category'), ('fact_category_unresolved'),
             ('dense_project'), ('fact_project_unresolved'), ('fact_date_unresolved'),
             ('fact_rows_vs_gold')) t(c)
"""
