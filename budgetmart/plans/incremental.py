"""Incremental loads: only new landing files, and keyed merges that never duplicate.

Incremental ingest keeps its own bookkeeping below a state folder:

* ``silver_budget/batch=N`` and ``silver_expenses/batch=N`` -- rows appended by run N
* ``loaded/batch=N`` -- the (path, modified_at) pairs run N loaded
* ``commits/batch=N`` -- written last; a batch without it never happened

Stored expenses carry no rate: it is attached when they are read, so that all of
them convert at today's rates whenever they were loaded.

A run that stops before its commit marker leaves an uncommitted batch, which
the next run overwrites; so a stop between runs loses nothing and loads
nothing twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from budgetmart import schemas
from budgetmart.operators.bronze import BUDGET_SUFFIX, EXPENSE_SUFFIX
from budgetmart.operators.currency import attach_rate
from budgetmart.operators.joins import broadcast_if_small
from budgetmart.operators.silver import SILVER_BUDGET_COLUMNS, SILVER_EXPENSE_COLUMNS, budget_lines_dated
from budgetmart.plans.layers import Layers
from budgetmart.plans.sinks import is_complete, list_children, write_parquet
from budgetmart.session import work_path
from budgetmart.streaming import sinks as versioned

BATCH_PREFIX = "batch="


def _committed(spark: SparkSession, root: str) -> list[int]:
    names = list_children(spark, f"{root}/commits")
    done = [int(n[len(BATCH_PREFIX):]) for n in names if n.startswith(BATCH_PREFIX)
            and is_complete(spark, f"{root}/commits/{n}")]
    return sorted(done)


def _read_batches(spark: SparkSession, root: str, table: str, batches: list[int], schema) -> DataFrame:
    """Rows of committed batches, with the number of their ``batch``."""
    if not batches:
        return spark.createDataFrame([], schema).withColumn("batch", F.lit(0))
    return (spark.read.schema(schema).option("basePath", f"{root}/{table}")
            .parquet(*[f"{root}/{table}/{BATCH_PREFIX}{b}" for b in batches]).withColumn("batch", F.col("batch").cast("int")))


def _current(spark: SparkSession, root: str, table: str, kind: str, schema: T.StructType) -> DataFrame:
    """A table's rows from the newest load of each file; a file delivered again replaces its rows."""
    done = _committed(spark, root)
    stored = T.StructType([*schema.fields, T.StructField("source_file", T.StringType())])
    loaded = _read_batches(spark, root, "loaded", done, LOADED_SCHEMA).where(F.col("path").startswith(f"landing/{kind}/"))
    newest = loaded.groupBy(F.element_at(F.split("path", "/"), -1).alias("source_file")).agg(F.max("batch").alias("batch"))
    return (_read_batches(spark, root, table, done, stored)
            .join(broadcast_if_small(newest), ["source_file", "batch"], "left_semi").select(*schema.fieldNames()))


def qualifying_files(landing_files: DataFrame) -> DataFrame:
    """Listed files whose name passes the suffix rule of their folder: ``path, modified_at, kind, file_name``."""
    files = landing_files.filter(~F.col("is_dir"))
    name = F.element_at(F.split("path", "/"), -1)
    kind = (F.when(F.col("path").startswith("landing/budget/") & name.endswith(BUDGET_SUFFIX), F.lit("budget"))
            .when(F.col("path").startswith("landing/expenses/") & name.endswith(EXPENSE_SUFFIX),
                  F.lit("expenses")))
    return files.select("path", "modified_at", kind.alias("kind"), name.alias("file_name")) \
        .filter(F.col("kind").isNotNull())


LOADED_SCHEMA = "path string, modified_at timestamp_ntz"
STORED_EXPENSES = T.StructType([f for f in schemas.SILVER_EXPENSES.fields if f.name not in ("rate", "amount_eur")])


def incremental_file_ingest(spark: SparkSession, tables_dir: str, state_dir: str | None = None) -> DataFrame:
    """Load the rows of files not loaded before; return the whole silver expense table."""
    root = (state_dir or work_path(spark, "incremental", tables_dir.strip("/").replace("/", "_"))).rstrip("/")
    layers = Layers(spark, tables_dir)
    done = _committed(spark, root)
    loaded = _read_batches(spark, root, "loaded", done, LOADED_SCHEMA)
    new_files = qualifying_files(layers.landing_files).join(loaded, ["path", "modified_at"], "left_anti")
    if not new_files.isEmpty():
        batch = (max(done) + 1) if done else 0
        names = new_files.select("kind", "file_name")
        budget_files = broadcast_if_small(
            names.filter(F.col("kind") == "budget").select(F.col("file_name").alias("source_file")))
        expense_files = broadcast_if_small(
            names.filter(F.col("kind") == "expenses").select(F.col("file_name").alias("source_file")))
        budget_new = layers.budget_rows.join(budget_files, "source_file", "left_semi")
        expense_new = layers.expense_rows.join(expense_files, "source_file", "left_semi")
        budget_clean = budget_lines_dated(budget_new, layers.projects, layers.aliases, layers.lookup).select(
            *SILVER_BUDGET_COLUMNS, "source_file")
        expense_clean = layers.prepared_expenses(expense_new).select(*STORED_EXPENSES.fieldNames(), "source_file")
        write_parquet(budget_clean, f"{root}/silver_budget/{BATCH_PREFIX}{batch}")
        write_parquet(expense_clean, f"{root}/silver_expenses/{BATCH_PREFIX}{batch}")
        write_parquet(new_files.select("path", "modified_at"), f"{root}/loaded/{BATCH_PREFIX}{batch}")
        write_parquet(spark.range(1).select(F.lit(batch).alias("batch")), f"{root}/commits/{BATCH_PREFIX}{batch}")
    stored = _current(spark, root, "silver_expenses", "expenses", STORED_EXPENSES)
    return (attach_rate(stored, layers.rates).withColumn("amount_eur", F.col("amount_local") * F.col("rate"))
            .select(*SILVER_EXPENSE_COLUMNS))


def incremental_silver_budget(spark: SparkSession, state_dir: str) -> DataFrame:
    """The silver budget table kept by :func:`incremental_file_ingest`."""
    root = state_dir.rstrip("/")
    return _current(spark, root, "silver_budget", "budget", schemas.SILVER_BUDGET)


# ---- keyed merge of expense rows ------------------------------------------------

MERGE_KEY = ["source_file", "id"]
# Tie-break on the raw columns in table order after landed_at (nulls lowest).
RAW_ORDER = ["landed_at", "year", "month", "department", "category", "amount_text", "_src_amount_eur",
             "_src_currency"]
MERGED_COLUMNS = ["source_file", "id", "landed_at", "department", "category", "amount_local", "project_id",
                  "country", "original_currency", "date", "rate", "amount_eur"]


def merge_rows(layers: Layers) -> DataFrame:
    """Prepared expense rows carrying what a merge needs to pick a winner per key."""
    raw = layers.expense_rows.withColumn("_src_amount_eur", F.col("amount_eur")) \
        .withColumn("_src_currency", F.col("currency"))
    return layers.prepared_expenses(raw, keep=("_src_amount_eur", "_src_currency"))


def changed_rows(stored: DataFrame | None, updates: DataFrame) -> DataFrame:
    """The rows that a merge of ``updates`` into ``stored`` must write, one per (source_file, id).

    The latest landing of a key wins, ties broken by the raw columns; structs
    compare field by field with nulls lowest.  A stored row gives way to one
    that is no older, so values derived from an equal raw row, such as its rate,
    follow the newest merge.  Keys whose row stays as it is are left out, so
    merging the same rows again writes nothing.
    """
    columns = [*RAW_ORDER, *(c for c in updates.columns if c not in (*MERGE_KEY, *RAW_ORDER))]
    # Most keys have one row, so sorting them by key before the shuffle would only fill memory.
    newest = updates.repartition(*MERGE_KEY).groupBy(*MERGE_KEY).agg(F.max(F.struct(*columns)).alias("_new"))
    if stored is not None:
        held = stored.select(*(F.col(c).alias(f"_held_{c}") for c in MERGE_KEY), F.struct(*columns).alias("_held"))
        same_key = [F.col(c).eqNullSafe(F.col(f"_held_{c}")) for c in MERGE_KEY]
        raw = lambda row: F.struct(*(F.col(f"{row}.{c}") for c in RAW_ORDER))
        newest = newest.join(held, same_key, "left").where(
            F.col("_held").isNull() | ((raw("_new") >= raw("_held")) & (F.col("_new") != F.col("_held"))))
    return newest.select(*MERGE_KEY, "_new.*")


def expense_upsert_merge(spark: SparkSession, tables_dir: str, target_dir: str | None = None) -> DataFrame:
    """Merge the landed expense rows into a silver table keyed by (source_file, id).

    The table is bucketed by file; only buckets that hold a new or changed row
    are written again.
    """
    root = (target_dir or work_path(spark, "expense_merge", tables_dir.strip("/").replace("/", "_"))).rstrip("/")
    version = versioned.latest_version(spark, f"{root}/{versioned.CURRENT}")
    stored = None if version is None else versioned.read_latest(spark, root)
    changes = changed_rows(stored, merge_rows(Layers(spark, tables_dir)))
    versioned.upsert_each_batch(root, MERGE_KEY)(changes, 0 if version is None else version + 1)
    return versioned.as_of_latest(spark, root, changes.limit(0)).select(*MERGED_COLUMNS)


# ---- reference SQL (DuckDB) -------------------------------------------------

def _merge_sql() -> str:
    from budgetmart.operators.silver import SILVER_SQL
    return f"""
WITH {SILVER_SQL.strip()}
SELECT source_file, id,
       arg_max_null(landed_at, o) AS landed_at, arg_max_null(department, o) AS department,
       arg_max_null(category, o) AS category, arg_max_null(amount_local, o) AS amount_local,
       arg_max_null(project_id, o) AS project_id, arg_max_null(country, o) AS country,
       arg_max_null(original_currency, o) AS original_currency, arg_max_null(date, o) AS date,
       arg_max_null(rate, o) AS rate, arg_max_null(amount_eur, o) AS amount_eur
FROM (SELECT *, (landed_at IS NOT NULL, landed_at, year IS NOT NULL, year, month IS NOT NULL, month,
                 department IS NOT NULL, department, category IS NOT NULL, category,
                 amount_text IS NOT NULL, amount_text, source_eur IS NOT NULL, source_eur,
                 source_currency IS NOT NULL, source_currency) AS o
      FROM clean_expenses_all)
GROUP BY source_file, id
"""


EXPENSE_UPSERT_MERGE_SQL = _merge_sql()
