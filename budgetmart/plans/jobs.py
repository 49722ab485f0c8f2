"""Jobs over a tables folder: each takes ``(spark, tables_dir, ...)`` and returns a DataFrame.

These are the named entry points of the library.  Each reads the landing
tables it needs from ``tables_dir`` and composes operators; none of them
collects data to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetmart.operators import (bronze, currency, dated_rates, dependencies, forecast, gold, labels, publications, quality,
                                  registry, reporting, sampling, silver, sketches, star, suggestions, totals, triangulation,
                                  versions)
from budgetmart.plans import incremental, publish, stable_keys
from budgetmart.plans.layers import Layers
from budgetmart.plans.sinks import folder_key, write_csv_export, write_table
from budgetmart.session import work_path


def _table_path(spark: SparkSession, tables_dir: str, name: str) -> str:
    """Where a job writes its own output table for one tables folder."""
    return work_path(spark, "tables", folder_key(tables_dir), name)


# ---- bronze, silver, gold -------------------------------------------------

def ingest_budget_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze budget lines of registered projects, written as the bronze budget table."""
    return write_table(Layers(spark, tables_dir).bronze_budget,
                       _table_path(spark, tables_dir, "bronze_budget"))


def ingest_expense_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bronze expense rows of registered projects, written as the bronze expense table."""
    return write_table(Layers(spark, tables_dir).bronze_expenses,
                       _table_path(spark, tables_dir, "bronze_expenses"))


def resolve_alias_chains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every misspelled project id with its registered id and the hops to it."""
    layers = Layers(spark, tables_dir)
    return registry.resolve_alias_chains(layers.aliases, layers.projects)


def rate_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One EUR rate per currency from the stored rate responses."""
    return Layers(spark, tables_dir).rates


def clean_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver budget, written as the silver budget table."""
    return write_table(Layers(spark, tables_dir).clean_budget, _table_path(spark, tables_dir, "silver_budget"))


def clean_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver expenses, written as the silver expense table."""
    return write_table(Layers(spark, tables_dir).clean_expenses,
                       _table_path(spark, tables_dir, "silver_expenses"))


def budget_vs_actual(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold: budget lines beside actual rows of the same grain, exported as headed CSV."""
    return write_csv_export(Layers(spark, tables_dir).gold, _table_path(spark, tables_dir, "gold_df"))


def convert_by_row_rule(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver expenses converted by the per-row currency rule (EUR as is, others need a rate)."""
    return silver.convert_by_row_rule(Layers(spark, tables_dir).clean_expenses)


def expenses_zero_filled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Converted expenses, missing amounts as 0, undated rows removed."""
    return silver.expenses_zero_filled(Layers(spark, tables_dir).clean_expenses)


def unmatched_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expense rows without a budget line on their grain."""
    layers = Layers(spark, tables_dir)
    return gold.unmatched_expenses(layers.clean_budget, layers.clean_expenses)


def unmatched_spend_reasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Why expense rows have no budget line, with the EUR spend that each cause hides per project."""
    layers = Layers(spark, tables_dir)
    return gold.unmatched_spend_reasons(layers.clean_budget, layers.clean_expenses)


def unspent_budget_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget lines without any expense row on their grain."""
    layers = Layers(spark, tables_dir)
    return gold.unspent_budget_lines(layers.clean_budget, layers.clean_expenses)


# ---- star schema and analysis models --------------------------------------

def dim_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Date dimension: one row per month-end in gold, with calendar attributes."""
    return star.dim_date(Layers(spark, tables_dir).gold_grains)


def dim_date_minimal(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Minimal date dimension: integer key and date for every month-end in gold."""
    return star.dim_date_minimal(Layers(spark, tables_dir).gold_grains)


def dim_department(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Departments seen in gold, numbered 1..n by value (null last)."""
    return star.named_dimension(Layers(spark, tables_dir).gold_grains, "department", "department_id")


def dim_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Countries seen in gold, numbered 1..n by value (null last)."""
    return star.named_dimension(Layers(spark, tables_dir).gold_grains, "country", "country_id")


def dim_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Categories seen in gold, numbered 1..n by value (null last)."""
    return star.named_dimension(Layers(spark, tables_dir).gold_grains, "category", "category_id")


def dim_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects seen in gold, numbered 1..n by id."""
    return star.named_dimension(Layers(spark, tables_dir).gold_grains, "project_id", "project_id_numeric")


def fact_expenses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fact table: one row per gold row with the five dimension keys and both EUR measures."""
    return star.fact_expenses(Layers(spark, tables_dir).staged_gold)


def dim_keyed_variant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Department, category and project as (dimension, key, name) rows in one table."""
    return star.dim_keyed_variant(Layers(spark, tables_dir).gold_grains)


def dim_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gap-free monthly calendar from the earliest to the latest dated row."""
    layers = Layers(spark, tables_dir)
    return star.dim_calendar(layers.clean_budget, layers.clean_expenses)


def date_bounds(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest and latest month-end over budget and expense rows together."""
    layers = Layers(spark, tables_dir)
    return star.date_bounds(layers.clean_budget, layers.clean_expenses)


def fact_analysis(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The long fact, written as Parquet."""
    layers = Layers(spark, tables_dir)
    return write_table(star.fact_analysis(layers.clean_budget, layers.clean_expenses),
                       _table_path(spark, tables_dir, "fact_analysis"))


# ---- rates ------------------------------------------------------------------

def rate_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every usable rate response with the previous rate of its currency and the change."""
    return currency.rate_history(Layers(spark, tables_dir).rate_responses)


def rate_fetch_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rate responses per base currency and outcome (ok, no EUR, error, not JSON, none)."""
    return currency.rate_fetch_failures(Layers(spark, tables_dir).rate_responses)


def unmapped_currencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Project currencies used by expenses that no usable rate covers."""
    return currency.unmapped_currencies(Layers(spark, tables_dir).clean_expenses)


def publication_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget and actual EUR per project as each monthly run knew them."""
    layers = Layers(spark, tables_dir)
    return publications.publication_history(layers.budget_lines, layers.expense_rows, layers.projects, layers.aliases,
                                            layers.lookup, layers.rate_responses)


def stable_key_publication(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the long fact of every monthly run with dimension keys that never change; returns the keys."""
    return stable_keys.stable_key_publication(spark, tables_dir)


# ---- versions and control totals --------------------------------------------

def latest_budget_version(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current budget line per (project, month, department, category)."""
    return versions.latest_budget_version(Layers(spark, tables_dir).budget_lines)


def budget_revision_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Revised budget lines: each version's amount beside the previous version's."""
    return versions.budget_revision_history(Layers(spark, tables_dir).budget_lines)


def duplicate_budget_grain(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget keys carried by more than one line, with the spread of their amounts."""
    return versions.duplicate_budget_grain(Layers(spark, tables_dir).clean_budget)


def budget_control_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per budget file: lines, missing amounts, total EUR and versions."""
    return versions.budget_control_totals(Layers(spark, tables_dir).budget_rows)


# ---- reporting ----------------------------------------------------------------

def _actuals(layers: Layers) -> DataFrame:
    return reporting.actual_rows(layers.expense_rows, layers.projects, layers.aliases, layers.rates,
                                 layers.lookup)


def _latest(layers: Layers) -> DataFrame:
    return versions.latest_budget_version(layers.budget_lines)


def variance_by_project_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget versus actual EUR per project and month, with the variance."""
    layers = Layers(spark, tables_dir)
    return reporting.variance_by_project_month(_latest(layers), _actuals(layers), layers.projects)


def variance_rollup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget and actual totals rolled up from category to department, country and total."""
    layers = Layers(spark, tables_dir)
    return reporting.variance_rollup(_latest(layers), _actuals(layers))


def cumulative_spend_vs_budget(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year-to-date budget, actuals and burn rate per project and month."""
    return reporting.cumulative_spend_vs_budget(variance_by_project_month(spark, tables_dir))


def top_overspent_lines(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    """The k budget lines with the largest overspend in EUR."""
    layers = Layers(spark, tables_dir)
    return reporting.top_overspent_lines(_latest(layers), _actuals(layers), k)


def monthly_spend_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actual EUR, rows and active projects per country and month."""
    return reporting.monthly_spend_by_country(_actuals(Layers(spark, tables_dir)))


def category_spend_share(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each category's share of its project's EUR actuals."""
    return reporting.category_spend_share(_actuals(Layers(spark, tables_dir)))


def month_over_month_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Change in a project's EUR actuals from the calendar month before."""
    return reporting.month_over_month_change(_actuals(Layers(spark, tables_dir)))


def rolling_three_month_spend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trailing three-calendar-month EUR actuals per project and month."""
    return reporting.rolling_three_month_spend(_actuals(Layers(spark, tables_dir)))


def monthly_spend_pivot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project and year, EUR actuals in twelve month columns and a total."""
    return reporting.monthly_spend_pivot(_actuals(Layers(spark, tables_dir)))


def currency_exposure(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Actuals per booking currency, local and EUR, with each currency's EUR share."""
    return reporting.currency_exposure(_actuals(Layers(spark, tables_dir)))


def reporting_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budgeted months without any expense rows, with the length of each gap run."""
    layers = Layers(spark, tables_dir)
    return reporting.reporting_gaps(layers.clean_budget, layers.clean_expenses, _latest(layers))


def budget_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project and year: budget lines with any actual spend and the budget they carry."""
    layers = Layers(spark, tables_dir)
    return reporting.budget_coverage(_latest(layers), layers.clean_expenses)


def convert_at_dated_rate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each expense converted at the rate known when it landed, beside today's rate."""
    layers = Layers(spark, tables_dir)
    dated = dated_rates.dated_rates(layers.expense_lines, layers.rate_responses, "original_currency", "landed_at")
    return dated.select("project_id", "date", "department", "category", "original_currency",
                        "amount_local", "landed_at", "dated_rate", "rate_at",
                        (dated["amount_local"] * dated["dated_rate"]).alias("amount_eur_dated"),
                        dated["amount_eur"].alias("amount_eur_latest"))


# ---- quality --------------------------------------------------------------------

def column_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Type, position and non-null count of every column of the raw row tables."""
    layers = Layers(spark, tables_dir)
    return quality.column_profile({"budget_rows": layers.budget_rows, "expense_rows": layers.expense_rows})


def null_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Missing values per column of the silver tables."""
    layers = Layers(spark, tables_dir)
    return quality.null_counts({"clean_budget": layers.clean_budget, "clean_expenses": layers.clean_expenses})


def unparsed_date_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether any silver row has a null date, and how many, per table."""
    layers = Layers(spark, tables_dir)
    return quality.unparsed_date_flags({"clean_budget": layers.clean_budget,
                                        "clean_expenses": layers.clean_expenses})


def distinct_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct department and category spellings in silver expenses, null included."""
    return quality.distinct_values(Layers(spark, tables_dir).clean_expenses, ["department", "category"])


def distinct_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact distinct values per grain column of both silver tables."""
    layers = Layers(spark, tables_dir)
    return quality.distinct_counts({"clean_budget": layers.clean_budget, "clean_expenses": layers.clean_expenses},
                                   ["project_id", "country", "department", "category", "date"])


def row_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts per layer, from raw rows to the facts."""
    layers = Layers(spark, tables_dir)
    return quality.row_counts({
        "budget_rows": layers.budget_rows, "expense_rows": layers.expense_rows,
        "ingest_budget_files": layers.bronze_budget, "ingest_expense_files": layers.bronze_expenses,
        "clean_budget": layers.clean_budget, "clean_expenses": layers.clean_expenses,
        "budget_vs_actual": layers.staged_gold, "fact_expenses": star.fact_expenses(layers.staged_gold),
        "fact_analysis": star.fact_analysis(layers.clean_budget, layers.clean_expenses)})


def project_set_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects present in only one of the silver tables."""
    layers = Layers(spark, tables_dir)
    return quality.project_set_reconciliation(layers.clean_budget, layers.clean_expenses)


def invalid_period_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw rows with an invalid period, written to their quarantine table."""
    layers = Layers(spark, tables_dir)
    return write_table(quality.invalid_period_rows(layers.budget_rows, layers.expense_rows),
                       _table_path(spark, tables_dir, "quarantine_invalid_period"))


def unparseable_amounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw expense rows with junk amount text, written to their quarantine table."""
    return write_table(quality.unparseable_amounts(Layers(spark, tables_dir).expense_rows),
                       _table_path(spark, tables_dir, "quarantine_unparseable_amounts"))


def duplicate_expense_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw expense rows landed more than once, with their copy count."""
    return quality.duplicate_expense_rows(Layers(spark, tables_dir).expense_rows)


def _tagged_expenses(layers: Layers) -> DataFrame:
    return bronze.tagged_expense_rows(layers.expense_rows, layers.projects, layers.aliases, layers.lookup)


def currency_mismatches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Expense rows whose source currency differs from the registry currency."""
    return quality.currency_mismatches(_tagged_expenses(Layers(spark, tables_dir)))


def open_period_blank_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Blank and filled amounts per project in the open and closed periods."""
    return quality.open_period_blank_check(Layers(spark, tables_dir).clean_expenses)


def missing_amount_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Silver expense rows whose amount is missing or failed to parse."""
    return quality.missing_amount_rows(Layers(spark, tables_dir).clean_expenses)


def expenses_for_month_filter(spark: SparkSession, tables_dir: str, year: int = 2025,
                              month: str = "07") -> DataFrame:
    """Raw expense rows of one year and exact month text."""
    return quality.expenses_for_month_filter(Layers(spark, tables_dir).expense_rows, year, month)


def budget_in_date_range(spark: SparkSession, tables_dir: str, lo: str = "2024-01-01",
                         hi: str = "2024-12-31") -> DataFrame:
    """Budget lines dated within [lo, hi].

    A month-end in that range implies a year in [year(lo), year(hi)], a
    filter on a raw column that reaches the Parquet scan and skips row groups.
    """
    lines = Layers(spark, tables_dir).budget_lines
    years = lines.filter(F.col("year").between(int(lo[:4]), int(hi[:4])))
    return quality.budget_in_date_range(years.select(*silver.SILVER_BUDGET_COLUMNS), lo, hi)


def head_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """First n silver budget rows in a total order."""
    return quality.head_rows(Layers(spark, tables_dir).clean_budget, n)


def tail_rows(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """Last n silver budget rows in the same order."""
    return quality.tail_rows(Layers(spark, tables_dir).clean_budget, n)


def late_expense_rows(spark: SparkSession, tables_dir: str, max_days: int = 60) -> DataFrame:
    """Expense rows landed more than max_days after their month closed."""
    return quality.late_expense_rows(_tagged_expenses(Layers(spark, tables_dir)), max_days)


def landing_lag_by_project(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per project: how long expense rows take to land after their month ends."""
    return quality.landing_lag_by_project(_tagged_expenses(Layers(spark, tables_dir)))


def ingest_manifest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed landing file with its project, load status and row count."""
    layers = Layers(spark, tables_dir)
    return quality.ingest_manifest(layers.landing_files, layers.budget_rows, layers.expense_rows,
                                   layers.lookup)


def project_activity_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per registered project: lines, date span and EUR totals on both sides."""
    layers = Layers(spark, tables_dir)
    return quality.project_activity_summary(layers.projects, layers.clean_budget, layers.clean_expenses)


def dimension_key_integrity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Violations per check over the built star schema (all zero when correct)."""
    layers = Layers(spark, tables_dir)
    gold_df = layers.staged_gold
    dims = star.dimensions(gold_df)
    return quality.dimension_key_integrity(gold_df, dims, star.fact_expenses(gold_df, dims))


def conform_category_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw department and category spellings mapped to canonical spellings."""
    layers = Layers(spark, tables_dir)
    return labels.conform_category_labels(layers.budget_rows, layers.expense_rows)


# ---- samples and sketches ---------------------------------------------------------

def audit_sample(spark: SparkSession, tables_dir: str, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """A repeatable Bernoulli sample of silver expense rows.

    The sample is drawn from the raw rows before the registry join (same
    inclusion probability per silver row, far less work).
    """
    layers = Layers(spark, tables_dir)
    sampled = sampling.audit_sample(layers.expense_rows, fraction, seed)
    return layers.prepared_expenses(sampled).select(*silver.SILVER_EXPENSE_COLUMNS)


def approx_amount_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of EUR amounts per country and category."""
    return sampling.approx_amount_quantiles(_actuals(Layers(spark, tables_dir)))


def approx_distinct_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct budget-grain keys with actual spend, per country."""
    return sampling.approx_distinct_keys(_actuals(Layers(spark, tables_dir)))


def approx_heavy_projects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Projects holding at least 1% of the expense rows, with their counts."""
    return sampling.heavy_projects(Layers(spark, tables_dir).clean_expenses)


# ---- published and staged outputs ----------------------------------------------

def publish_star_schema(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write gold, five dimensions and the fact below the work folder; return the fact."""
    return publish.publish_star_schema(spark, tables_dir)


def reload_gold_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gold written as headed CSV and read back with its schema."""
    return publish.reload_gold_export(spark, tables_dir)


def staged_layer_run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The restartable staged flow; returns the stored long fact."""
    return publish.staged_layer_run(spark, tables_dir)


def incremental_file_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load only landing files not loaded before; returns the silver expense table."""
    return incremental.incremental_file_ingest(spark, tables_dir)


def expense_upsert_merge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merge landed expense rows into the keyed silver table; returns the merged table."""
    return incremental.expense_upsert_merge(spark, tables_dir)


# ---- derived rates, forecasts and anomalies ------------------------------------------

def triangulate_missing_rates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """EUR rates for currencies without a usable direct rate, through cross rates."""
    layers = Layers(spark, tables_dir)
    return triangulation.triangulate_missing_rates(layers.rates, layers.rate_responses)


def forecast_open_period_spend(spark: SparkSession, tables_dir: str, as_of: str = "2025-07-31") -> DataFrame:
    """Forecast EUR actuals of each open-month budget line from its recent history."""
    layers = Layers(spark, tables_dir)
    return forecast.forecast_open_period_spend(_latest(layers), _actuals(layers), as_of)


def expense_anomaly_flags(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every dated expense row with its robust z-score within (project, category, month)."""
    return forecast.expense_anomaly_flags(_actuals(Layers(spark, tables_dir)))


def forecast_backtest(spark: SparkSession, tables_dir: str, as_of: str = "2025-01-31") -> DataFrame:
    """Held-out accuracy of the forecast: forecast from ``as_of`` and compare with the known actuals."""
    layers = Layers(spark, tables_dir)
    return forecast.forecast_backtest(_latest(layers), _actuals(layers), as_of)


def variance_by_department_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Budget versus actual EUR per project, department and month, with the variance."""
    layers = Layers(spark, tables_dir)
    return reporting.variance_by_department_month(_latest(layers), _actuals(layers), layers.projects)


def conversion_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per booking currency and month: EUR at today's rate versus at the rate known on landing."""
    layers = Layers(spark, tables_dir)
    dated = dated_rates.dated_rates(layers.expense_lines, layers.rate_responses, "original_currency", "landed_at")
    return dated_rates.conversion_drift(dated)


def rate_staleness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per booking currency and month-end: the rate applied and its age in days."""
    layers = Layers(spark, tables_dir)
    return dated_rates.rate_staleness(layers.clean_expenses, layers.rates)


def suggest_project_aliases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Registered projects that an unknown file name probably means, and the rows that an alias would bring back."""
    layers = Layers(spark, tables_dir)
    return suggestions.suggest_project_aliases(layers.budget_rows, layers.expense_rows, layers.projects, layers.lookup)


def column_dependencies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which columns of the landed tables determine others, and how many rows break each rule."""
    layers = Layers(spark, tables_dir)
    return dependencies.column_dependencies(spark, {"budget_rows": layers.budget_rows, "expense_rows": layers.expense_rows})


def spend_sketches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active budget lines and median amounts for any mix of country, department and month, from one stored summary."""
    stored = write_table(sketches.summarize_spend(_actuals(Layers(spark, tables_dir))),
                         _table_path(spark, tables_dir, "spend_summaries"))
    return sketches.spend_by_level(stored)


def published_totals_bridge(spark: SparkSession, tables_dir: str) -> DataFrame:
    """From each project's true budget and spend to the totals of the published fact, cause by cause."""
    layers = Layers(spark, tables_dir)
    counted = layers.expense_rows.groupBy(*layers.expense_rows.columns).agg(F.count(F.lit(1)).alias("copies"))
    return totals.published_totals_bridge(layers.budget_lines, layers.prepared_expenses(counted, keep=("copies",)))
