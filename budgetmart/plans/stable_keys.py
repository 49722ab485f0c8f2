"""Publish the long fact month after month with dimension keys that never change.

The keys of a run hold for all later ones, so a row is written once, by the
first run that sees it.  A run's fact is what all runs up to it have written,
converted at its own rates (see :mod:`budgetmart.plans.runs` for the folders):

* ``keys/upto=R`` -- the keys given by the runs up to R that were not published before
* ``rows/upto=R/run_date=...`` -- the rows that each of these runs saw first, with keys
* ``rates/upto=R`` -- the EUR rates as of each of these runs
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from budgetmart.functions import calendar as cal
from budgetmart.operators.joins import broadcast_if_small, number_in_order
from budgetmart.operators.publications import FIRST_RUN, LAST_RUN, rates_by_run, seen_in
from budgetmart.plans.layers import Layers
from budgetmart.plans.runs import RunTables
from budgetmart.plans.sinks import folder_key, write_parquet
from budgetmart.session import work_path

DIMENSIONS = {"department": "department", "country": "country", "category": "category", "project": "project_id"}
KEYS = "dimension string, key int, name string, first_run date"
ROWS = ("date date, record_type string, amount double, currency string, project_id string, country string, department string, "
        "category string, department_key int, country_key int, category_key int, project_key int, run_date date")
RATES = "currency string, run_date date, rate double"


def published_dimensions(spark: SparkSession, root: str, run: date | None = None) -> DataFrame:
    """The key table as of ``run``, or the newest."""
    keys = RunTables(spark, root).read("keys", KEYS)
    return keys if run is None else keys.where(F.col("first_run") <= F.lit(run))


def published_fact(spark: SparkSession, root: str, run: date) -> DataFrame:
    """The long fact that ``run`` published, with its keys and at its rates."""
    tables = RunTables(spark, root)
    rows = tables.read("rows", ROWS).where(F.col("run_date") <= F.lit(run))
    rates = tables.read("rates", RATES).where(F.col("run_date") == F.lit(run)).select("currency", "rate")
    amount = F.when(F.col("record_type") == "Budget", F.col("amount")).otherwise(F.col("amount") * F.col("rate"))
    return rows.join(broadcast_if_small(rates), "currency", "left").select(
        cal.date_id("date").alias("date_key"), cal.year_month_id("date").alias("year_month_key"), "date", "record_type",
        F.coalesce(amount, F.lit(0.0)).alias("amount_eur_final"), *(f"{name}_key" for name in DIMENSIONS), *DIMENSIONS.values())


def new_keys(rows: DataFrame, known: DataFrame) -> DataFrame:
    """Keys for the values of ``rows`` that ``known`` lacks, numbered on from its highest in order of run and value, null last."""
    values = rows.select("run_date", *DIMENSIONS.values()).distinct()
    members = F.array(*(F.struct(F.lit(name).alias("dimension"), F.col(column).alias("name")) for name, column in DIMENSIONS.items()))
    found = values.select("run_date", F.inline(members)).groupBy("dimension", "name").agg(F.min("run_date").alias("first_run"))
    same = (found["dimension"] == known["dimension"]) & found["name"].eqNullSafe(known["name"])
    numbered = number_in_order(found.join(known, same, "left_anti"), ["dimension", "first_run", "name"], "place")
    begins = numbered.groupBy("dimension").agg((F.min("place") - 1).alias("before"))
    highest = known.groupBy("dimension").agg(F.max("key").alias("highest"))
    offsets = F.broadcast(begins.join(highest, "dimension", "left"))  # one row for each of the four dimensions
    key = F.col("place") - F.col("before") + F.coalesce("highest", F.lit(0))
    return numbered.join(offsets, "dimension").select("dimension", key.cast("int").alias("key"), "name", "first_run")


def publish(layers: Layers, root: str, first: date = FIRST_RUN, last: date = LAST_RUN) -> DataFrame:
    """Publish every run up to ``last`` that ``root`` lacks, and return the key table.

    Rows that earlier runs saw are not written again, though finding the new ones
    reads the landing times of all.  A run that was published before changes nothing.
    """
    spark, tables = layers.spark, RunTables(layers.spark, root)
    done = tables.done()
    if done and done[-1] >= last:
        return published_dimensions(spark, root)
    if done:
        first = (done[-1] + timedelta(days=32)).replace(day=1) - timedelta(days=1)
    names = ["date", "project_id", "country", "department", "category"]
    shape = lambda df, kind, amount, currency: df.select(
        *names, F.lit(kind).alias("record_type"), F.col(amount).alias("amount"), currency.alias("currency"), "landed_at")
    rows = shape(layers.expense_lines, "Expense", "amount_local", F.col("original_currency")).unionByName(
        shape(layers.budget_lines, "Budget", "budget_eur", F.lit(None).cast("string")))
    if done:
        rows = rows.where(F.last_day(F.to_date("landed_at")) > F.lit(done[-1]))
    rows = rows.withColumn("run_date", seen_in("landed_at", first, last)).where("run_date is not null").drop("landed_at")

    known = published_dimensions(spark, root)
    write_parquet(new_keys(rows, known), tables.path("keys", last))
    keys = known.unionByName(spark.read.schema(KEYS).parquet(tables.path("keys", last)))
    for name, column in DIMENSIONS.items():
        own = broadcast_if_small(keys.where(F.col("dimension") == name).select(F.col("name").alias("_name"), F.col("key").alias(f"{name}_key")))
        rows = rows.join(own, rows[column].eqNullSafe(own["_name"]), "left").drop("_name")
    rows.hint("rebalance", "run_date").write.mode("overwrite").partitionBy("run_date").parquet(tables.path("rows", last))
    rates = rates_by_run(layers.rate_responses, FIRST_RUN, last).where(F.col("run_date") >= F.lit(first))
    write_parquet(rates, tables.path("rates", last))
    tables.commit(last)
    return published_dimensions(spark, root)


def stable_key_publication(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Publish all monthly runs over the landed rows and return the key table."""
    return publish(Layers(spark, tables_dir), root or work_path(spark, "publications", folder_key(tables_dir), unique=True))
