"""Publishing jobs: the star schema, the gold export round trip and the staged, restartable flow."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetmart import schemas
from budgetmart.operators import currency, registry, silver, star
from budgetmart.functions.amounts import parse_amount
from budgetmart.functions.periods import month_end
from budgetmart.plans.layers import Layers
from budgetmart.plans.sinks import (fingerprint, folder_key, is_complete, read_csv, require_paths, write_csv,
                                    write_if_not_empty, write_parquet)
from budgetmart.session import work_path
from budgetmart.sources.tables import table_path

# Dimensions with a natural bound (calendar months, departments, countries) are
# written as one file; projects and categories (free text included) grow with data.
SINGLE_FILE_DIMENSIONS = {"dim_date", "dim_department", "dim_country"}
LAYER_INPUTS = ("budget_rows", "expense_rows", "projects", "project_aliases", "rate_responses")


def publish_star_schema(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Raw rows to gold, five dimensions and the fact; all seven written as headed CSV.

    Gold is computed once and staged as Parquet; the CSV export, the
    dimensions and the fact all read the staged copy.  Each output folder is
    replaced on a rerun.  Returns the fact as published.
    """
    require_paths(spark, [table_path(tables_dir, n) for n in LAYER_INPUTS])
    out = (out_dir or work_path(spark, "published", folder_key(tables_dir))).rstrip("/")
    return publish_layers(spark, Layers(spark, tables_dir), out)


def publish_from_landing(spark: SparkSession, landing_root: str, registry_dir: str, out_dir: str) -> DataFrame:
    """The whole batch from real landing folders to the seven published outputs.

    ``landing_root`` holds ``budget/`` (``*_budget.csv``) and ``expenses/``
    (``*.db``); ``registry_dir`` holds the ``projects``, ``project_aliases``
    and ``rate_responses`` tables.  A missing folder fails the run at once.
    """
    from budgetmart.sources.files import read_budget_csv_folder, read_expense_databases
    from budgetmart.sources.tables import read_table
    root = landing_root.rstrip("/")
    require_paths(spark, [f"{root}/budget", f"{root}/expenses"] +
                  [table_path(registry_dir, n) for n in ("projects", "project_aliases", "rate_responses")])
    layers = Layers.from_frames(
        spark,
        projects=read_table(spark, registry_dir, "projects"),
        aliases=read_table(spark, registry_dir, "project_aliases"),
        rate_responses=read_table(spark, registry_dir, "rate_responses"),
        budget_rows=read_budget_csv_folder(spark, f"{root}/budget"),
        expense_rows=read_expense_databases(spark, f"{root}/expenses"))
    return publish_layers(spark, layers, out_dir.rstrip("/"))


def publish_layers(spark: SparkSession, layers: Layers, out: str) -> DataFrame:
    """Write gold, the dimensions and the fact of ``layers`` below ``out``; return the fact."""
    staged_gold = f"{out}/_staged/gold"
    write_parquet(layers.gold, staged_gold)
    gold = spark.read.parquet(staged_gold)
    write_csv(gold, f"{out}/gold_df")
    dims = star.dimensions(gold)
    for name, df in dims.items():
        write_csv(df, f"{out}/{name}", single_file=name in SINGLE_FILE_DIMENSIONS)
    fact = star.fact_expenses(gold, dims)
    write_csv(fact, f"{out}/fact_expenses")
    return read_csv(spark, f"{out}/fact_expenses", schemas.FACT_EXPENSES)


def reload_gold_export(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Export gold as headed CSV and read it back with its declared schema."""
    path = (out_dir or work_path(spark, "gold_export", folder_key(tables_dir))).rstrip("/") + "/gold_df"
    write_csv(Layers(spark, tables_dir).gold, path)
    return read_csv(spark, path, schemas.GOLD)


# ---- staged, restartable flow -----------------------------------------------------

def silver_budget_from_bronze(bronze_budget: DataFrame, lookup: DataFrame) -> DataFrame:
    """Silver budget from a stored bronze table (file token -> registered id)."""
    resolved = registry.tag_with_registry(bronze_budget, "project_id", lookup)
    return resolved.select("department", "category", "budget_eur",
                           F.col("_resolved_id").alias("project_id"), "country",
                           month_end("year", "month").alias("date"))


def silver_expenses_from_bronze(bronze_expenses: DataFrame, lookup: DataFrame, rates: DataFrame) -> DataFrame:
    """Silver expenses from a stored bronze table."""
    resolved = registry.tag_with_registry(bronze_expenses, "project_id", lookup)
    prepared = resolved.select(
        "department", "category", parse_amount("amount_local").alias("amount_local"),
        F.col("_resolved_id").alias("project_id"), "country", "original_currency",
        month_end("year", "month").alias("date"))
    with_rate = currency.attach_rate(prepared, rates)
    return with_rate.withColumn("amount_eur", F.col("amount_local") * F.col("rate")) \
        .select(*silver.SILVER_EXPENSE_COLUMNS)


def _stage(spark: SparkSession, path: str, build) -> DataFrame:
    """Reuse a complete stored layer, or build, store and reread it."""
    if not is_complete(spark, path):
        write_if_not_empty(build(), path)
    if not is_complete(spark, path):
        # Nothing stored and nothing to store: an empty layer of the right shape.
        return build().limit(0)
    return spark.read.parquet(path)


def stage_root(spark: SparkSession, tables_dir: str, stage_dir: str | None = None) -> str:
    """Where the layers of the present input files are stored."""
    base = (stage_dir or work_path(spark, "staged", folder_key(tables_dir))).rstrip("/")
    return f"{base}/inputs={fingerprint(spark, [table_path(tables_dir, n) for n in LAYER_INPUTS])}"


def staged_layer_run(spark: SparkSession, tables_dir: str, stage_dir: str | None = None) -> DataFrame:
    """Bronze -> silver -> calendar and long fact, each layer stored before the next reads it.

    A stopped run restarts where it stopped: complete layers (those with a
    ``_SUCCESS`` marker) are reused and incomplete ones rebuilt.  Layers lie in
    a folder named by the state of the input files, so a run over changed
    inputs starts afresh.  Silver
    layers live at their own paths, never over the bronze they read.
    Returns the stored long fact.
    """
    root = stage_root(spark, tables_dir, stage_dir)
    layers = Layers(spark, tables_dir)
    lookup = layers.lookup
    bb = _stage(spark, f"{root}/bronze_budget", lambda: layers.bronze_budget)
    be = _stage(spark, f"{root}/bronze_expenses", lambda: layers.bronze_expenses)
    sb = _stage(spark, f"{root}/silver_budget", lambda: silver_budget_from_bronze(bb, lookup))
    se = _stage(spark, f"{root}/silver_expenses", lambda: silver_expenses_from_bronze(be, lookup, layers.rates))
    _stage(spark, f"{root}/dim_calendar", lambda: star.dim_calendar(sb, se))
    return _stage(spark, f"{root}/fact_analysis", lambda: star.fact_analysis(sb, se))

