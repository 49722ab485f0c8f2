"""The layers of one run over a tables folder, built lazily and shared by the jobs."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from budgetmart.operators import bronze, currency, gold, registry, silver, star
from budgetmart.operators.joins import keep_small
from budgetmart.plans.sinks import write_table
from budgetmart.session import work_path
from budgetmart.sources.tables import Landing


class Layers:
    """Lazy DataFrames for bronze, silver, gold and the star schema of one folder.

    Nothing is computed until an action runs; every property returns the same
    DataFrame object, so one job that uses a layer twice builds one plan for it.
    """

    def __init__(self, spark: SparkSession, tables_dir: str | None, **frames: DataFrame):
        self.spark = spark
        self.tables_dir = tables_dir
        self.landing = Landing(spark, tables_dir) if tables_dir else None
        # Any landing table may be given as a DataFrame instead (e.g. rows read
        # from real landing folders); it then replaces the table of that name.
        for name, df in frames.items():
            self.__dict__[name] = df

    @classmethod
    def from_frames(cls, spark: SparkSession, **frames: DataFrame) -> "Layers":
        """Layers over DataFrames named like the landing tables (``projects``,
        ``aliases``, ``budget_rows``, ``expense_rows``, ``rate_responses``, ...)."""
        return cls(spark, None, **frames)

    @cached_property
    def projects(self) -> DataFrame:
        return self.landing.projects

    @cached_property
    def aliases(self) -> DataFrame:
        return self.landing.project_aliases

    @cached_property
    def budget_rows(self) -> DataFrame:
        return self.landing.budget_rows

    @cached_property
    def expense_rows(self) -> DataFrame:
        return self.landing.expense_rows

    @cached_property
    def rate_responses(self) -> DataFrame:
        return self.landing.rate_responses

    @cached_property
    def landing_files(self) -> DataFrame:
        return self.landing.landing_files

    @cached_property
    def lookup(self) -> DataFrame:
        """Token -> registered project, resolved once per run and kept (it is small)."""
        return registry.project_lookup(self.projects, self.aliases)

    @cached_property
    def rates(self) -> DataFrame:
        """The rate table, kept once per run (one row per currency code)."""
        return keep_small(currency.rate_table(self.rate_responses))

    @cached_property
    def bronze_budget(self) -> DataFrame:
        return bronze.ingest_budget_files(self.budget_rows, self.projects, self.aliases, self.lookup)

    @cached_property
    def bronze_expenses(self) -> DataFrame:
        return bronze.ingest_expense_files(self.expense_rows, self.projects, self.aliases, self.lookup)

    @cached_property
    def budget_lines(self) -> DataFrame:
        """Silver budget plus raw version, landed_at, source_file, id, year, month."""
        return silver.budget_lines_dated(self.budget_rows, self.projects, self.aliases, self.lookup)

    @cached_property
    def expense_lines(self) -> DataFrame:
        """Silver expenses plus source_file, id, landed_at, year, month, amount_text."""
        return silver.expense_rows_prepared(self.expense_rows, self.projects, self.aliases, self.rates,
                                            lookup=self.lookup)

    def prepared_expenses(self, rows: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
        """Any subset or variant of the raw expense rows, prepared like silver."""
        return silver.expense_rows_prepared(rows, self.projects, self.aliases, self.rates, keep, self.lookup)

    @cached_property
    def clean_budget(self) -> DataFrame:
        return self.budget_lines.select(*silver.SILVER_BUDGET_COLUMNS)

    @cached_property
    def clean_expenses(self) -> DataFrame:
        return self.expense_lines.select(*silver.SILVER_EXPENSE_COLUMNS)

    @cached_property
    def gold(self) -> DataFrame:
        return gold.budget_vs_actual(self.clean_budget, self.clean_expenses)

    @cached_property
    def gold_grains(self) -> DataFrame:
        """Distinct (date, project, country, department, category) in gold; all that the dimensions need."""
        return gold.gold_grains(self.clean_budget, self.clean_expenses)

    @cached_property
    def staged_gold(self) -> DataFrame:
        """Gold computed once and materialized, for jobs that read it several times."""
        return write_table(self.gold, work_path(self.spark, "gold", unique=True))

    def dimensions(self, gold_df: DataFrame | None = None) -> dict[str, DataFrame]:
        return star.dimensions(gold_df if gold_df is not None else self.gold)
